"""Structured Streaming jobs over the visit log.

Every job reads the visit log as a file stream with its declared schema and
keeps late rows however late they are.  Where each record must count once, the
stream's state holds every record id seen; use the RocksDB state store provider
for large logs.  Results are plain Parquet, and a job that is started again with
the same output folder goes on where it stopped, without losing or repeating rows.
"""
