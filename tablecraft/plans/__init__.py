"""Pipelines over the sales and survey tables.

Modules hold DataFrame-level builders (taking and returning DataFrames) and,
beside each, the SQL that states the same result for an independent engine.
``tablecraft.plans.jobs`` binds the builders to a dataset directory.
"""
