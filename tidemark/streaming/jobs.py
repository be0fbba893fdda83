"""Two incremental jobs: daily judged-unit counts and a per-state account profile.

Both read files from a folder with a declared schema, aggregate with state
kept by Spark's state store, append updates through ``batch_log_writer`` and
keep progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or double-counting rows.  ``run_*`` helpers process what
is available (``availableNow``) and then write the final result as a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import run_dir
from tidemark.sources.files import CSV_READ_OPTIONS
from tidemark.sources.schemas import AWARD_WINNERS, CARD_ACCOUNTS
from tidemark.streaming.batch_log import batch_log_writer, latest_per_key

DAILY_UNIT_SCHEMA = T.StructType(
    [
        T.StructField("judgment_day", T.DateType(), True),
        T.StructField("award", T.StringType(), True),
        T.StructField("unit_id", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)

STATE_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("state", T.IntegerType(), True),
        T.StructField("accounts", T.LongType(), True),
        T.StructField("frauds", T.LongType(), True),
        T.StructField("balance_sum", T.LongType(), True),
        T.StructField("balance_count", T.LongType(), True),
    ]
)


def _file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    file_format: str,
    file_pattern: str | None,
    files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).option("header", "true")
    return reader.format(file_format).load(source)


def _snapshot(result: DataFrame, workdir: str) -> DataFrame:
    """Write the current result as a table in a new folder and read it back."""
    target = f"{workdir}/results/{uuid.uuid4().hex}"
    result.write.mode("errorifexists").parquet(target)
    return result.sparkSession.read.parquet(target)


def _start(updates: DataFrame, log_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(log_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- award judgments

def start_daily_unit_counts(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    *,
    lateness: str | None = None,
    file_format: str = "parquet",
    file_pattern: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream award rows and keep per (day, award, unit) row counts.

    Rows without a judgment time are skipped.  All others count, however late,
    so the state grows with the number of units.  Where rows are known to be at
    most ``lateness`` behind the latest one, passing it lets Spark drop the state
    of finished days, and drop rows that are later still.
    """
    rows = _file_stream(spark, source, AWARD_WINNERS, file_format, file_pattern, files_per_trigger)
    # The judgment time has no zone; its wall clock read as UTC gives the
    # instant that drives the watermark and day windows, whatever the session
    # time zone, while the output day is taken from the wall clock itself.
    event = F.timestamp_seconds(F.unix_timestamp("last_judgment_at"))
    judged = rows.filter(F.col("last_judgment_at").isNotNull()).withColumn("_event", event)
    if lateness:
        judged = judged.withWatermark("_event", lateness)
    counts = (
        judged.groupBy(
            F.window("_event", "1 day"),
            F.to_date("last_judgment_at").alias("judgment_day"),
            "award",
            "unit_id",
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("judgment_day", "award", "unit_id", "rows")
    )
    return _start(counts, log_path, checkpoint, available_now)


def daily_unit_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows and distinct units per judgment day and award, from the stream's log."""
    units = latest_per_key(spark, log_path, DAILY_UNIT_SCHEMA, ["judgment_day", "award", "unit_id"])
    return units.groupBy("judgment_day", "award").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("unit_id").alias("units")
    )


def table_files(folder: str, name: str) -> str:
    """A path pattern for ``<folder>/<name>.parquet``, be it one file or a folder of parts.

    A file stream takes a plain path for a folder; a pattern stands for either.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def run_daily_unit_counts(
    spark: SparkSession, folder: str, workdir: str | None = None, lateness: str | None = None
) -> DataFrame:
    """Stream ``award_winners.parquet`` from ``folder`` to the end and return the
    final counts, written as a table under ``workdir``."""
    workdir = workdir or run_dir(spark, "award_stream_daily_counts")
    query = start_daily_unit_counts(
        spark,
        table_files(folder, "award_winners"),
        f"{workdir}/log",
        f"{workdir}/checkpoint",
        lateness=lateness,
    )
    query.awaitTermination()
    return _snapshot(daily_unit_counts(spark, f"{workdir}/log"), workdir)


# ---------------------------------------------------------------- card accounts

def start_state_profile(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    *,
    file_format: str = "parquet",
    file_pattern: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream account files and keep per-state rows, frauds and balance totals."""
    rows = _file_stream(spark, source, CARD_ACCOUNTS, file_format, file_pattern, files_per_trigger)
    totals = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("fraudRisk") == 1).alias("frauds"),
        F.sum("balance").cast("bigint").alias("balance_sum"),
        F.count("balance").alias("balance_count"),
    )
    return _start(totals, log_path, checkpoint, available_now)


def state_profile(spark: SparkSession, log_path: str) -> DataFrame:
    """The current per-state profile, with the mean balance."""
    latest = latest_per_key(spark, log_path, STATE_PROFILE_SCHEMA, ["state"])
    return latest.withColumn(
        "mean_balance", F.try_divide(F.col("balance_sum"), F.col("balance_count"))
    )


def run_state_profile(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Stream ``card_accounts.parquet`` from ``folder`` to the end and return the
    final profile, written as a table under ``workdir``."""
    workdir = workdir or run_dir(spark, "fraud_stream_state_profile")
    query = start_state_profile(
        spark, table_files(folder, "card_accounts"), f"{workdir}/log", f"{workdir}/checkpoint"
    )
    query.awaitTermination()
    return _snapshot(state_profile(spark, f"{workdir}/log"), workdir)


# ---------------------------------------------------------------- DuckDB SQL of the results

DAILY_UNIT_COUNTS_SQL = """
SELECT CAST(last_judgment_at AS DATE) AS judgment_day, award, count(*) AS rows,
       count(DISTINCT unit_id) AS units
FROM award_winners WHERE last_judgment_at IS NOT NULL GROUP BY 1, 2
"""

STATE_PROFILE_SQL = """
SELECT state, count(*) AS accounts, count(*) FILTER (WHERE fraudRisk = 1) AS frauds,
       CAST(sum(balance) AS BIGINT) AS balance_sum, count(balance) AS balance_count,
       avg(balance) AS mean_balance
FROM card_accounts GROUP BY state
"""
