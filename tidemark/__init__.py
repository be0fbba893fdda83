"""tidemark: audit, clean and summarise large raw tables with Spark.

The library is a set of plain functions over Spark DataFrames:

* ``tidemark.sources``   – declared table schemas, Parquet/CSV/JSON readers and
  writers that round-trip values losslessly, session views and stored tables.
* ``tidemark.functions`` – column expressions: tolerant date parsing with
  century repair, place splitting, safe ratios, bands and flags, keyed hashes.
* ``tidemark.operators`` – DataFrame-to-DataFrame building blocks: profiles
  (nulls, NaNs, typed summaries, moments), key audits and de-duplication,
  frequency tables and crosstabs, samples, re-layouts and risk scoring.
* ``tidemark.plans``     – the end-to-end jobs over the card-account,
  housing-block and award-winner tables, each ``job(spark, folder)``.
* ``tidemark.streaming`` – incremental versions of two of those jobs, with
  checkpointed progress and append-only output.
"""

__version__ = "0.1.0"
