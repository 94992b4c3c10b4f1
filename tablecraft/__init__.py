"""tablecraft: DataFrame operators and pipelines for cleaning, checking and
analysing property-sales and water-survey tables on Apache Spark.

Sub-packages:
  sources    loading tables, declared schemas, versioned table storage
  functions  column expressions that differ from a single built-in call
  operators  DataFrame-to-DataFrame building blocks (rewrites, dedupe,
             ranking, shares, integrity checks, skew-safe joins)
  plans      the pipelines: sales cleaning, survey exploration, audit,
             access planning, checks and jobs taking (spark, root)
  streaming  Structured Streaming versions of the visit-log jobs
"""

__version__ = "0.1.0"
