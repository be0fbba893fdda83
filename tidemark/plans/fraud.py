"""Jobs over the card-account table: key audits, cleaning, segment summaries,
re-layout, samples and a fraud-risk model.

Each job is ``job(spark, folder, **parameters) -> DataFrame`` and reads
``card_accounts.parquet`` from ``folder`` with its declared schema (the CSV
ingest job reads a folder of CSV parts instead).  Jobs that say so first
remove exact duplicate rows; all others use the rows as stored.

Grouping by state is skew-safe: one state holds a large share of the rows,
and every per-state aggregate here is algebraic (counts, sums, extremes,
means) or a distinct count, which Spark pre-aggregates on each partition
before the shuffle; a distinct count is shuffled on (state, id), spreading a
large state over many tasks.

Where a result can be stated in SQL, a DuckDB query over the same table sits
beside the job as ``<NAME>_SQL``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of, quoted
from tidemark.functions.casts import as_text
from tidemark.operators.frequency import crosstab, rates_with_subtotals
from tidemark.operators.keys import conflicting_values, drop_exact_duplicates, key_audit as audit_key
from tidemark.operators.layout import cluster_by_key, partition_profile as profile_partitions
from tidemark.operators.profile import (
    aggregate_by_spec,
    column_quality,
    describe,
    first_by_key,
    moment_panel as panel,
    null_fractions as fractions,
)
from tidemark.operators.ranges import usual_ranges
from tidemark.operators.sampling import bernoulli_sample, keyed_sample
from tidemark.operators.scoring import fit_outcome_model, keyed_test_rows, score_rows
from tidemark.operators.segments import with_segment
from tidemark.operators.sketches import distinct_sketches, distinct_with_subtotals
from tidemark.session import in_small_merges, in_small_tasks, run_dir, stored, view_name
from tidemark.sources.catalog import register_view, save_table
from tidemark.sources.files import read_csv, write_csv
from tidemark.sources.schemas import CARD_ACCOUNTS
from tidemark.sources.tables import card_accounts

KEY = "custID"
MEASURES = ("balance", "numTrans", "numIntlTrans")
RISK_FLAG_VALUES = (0, 1)


def _distinct_with_null(column: Column) -> Column:
    """Distinct values, a null counting as one value when it occurs."""
    return F.count_distinct(column) + F.coalesce(F.max(column.isNull().cast("int")), F.lit(0))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts with exact duplicate rows removed (nulls equal, one copy kept)."""
    return drop_exact_duplicates(card_accounts(spark, folder))


# ---------------------------------------------------------------- ingest and layout

def csv_ingest(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read a folder of headed CSV part files as one typed accounts table.

    The declared schema replaces inference, so no pass over the data happens
    before the job runs and a null stays null.
    """
    return read_csv(spark, csv_folder, CARD_ACCOUNTS, header=True, multi_line=False)


def state_relayout(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    num_partitions: int | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Rewrite the accounts as headed CSV with each state in one part file, then reload.

    Rows are hash-partitioned by state, so every state lands in exactly one
    partition and hence one file.  Without ``target`` the job writes a fresh
    folder of its own in overwrite mode; a ``target`` of the caller's is
    replaced only with ``mode="overwrite"``, which makes a rerun give the same
    folder content and rows, not twice the rows.
    """
    mode = mode or ("overwrite" if target is None else "errorifexists")
    target = target or run_dir(spark, "fraud_state_relayout")
    laid_out = cluster_by_key(card_accounts(spark, folder), "state", num_partitions)
    write_csv(laid_out, target, header=True, mode=mode)
    return read_csv(spark, target, CARD_ACCOUNTS, header=True, multi_line=False)


def partition_profile(spark: SparkSession, folder: str, num_partitions: int = 200) -> DataFrame:
    """Rows and states per partition once the accounts are laid out by state."""
    return profile_partitions(
        card_accounts(spark, folder), "state", num_partitions, keys_name="states"
    )


def state_partitioned_table(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    states: Sequence[int] | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Store the accounts as Parquet in ``state=<code>`` folders and read them back.

    Adaptive execution sizes the writers by their data: small states share a
    task and a dominant state is split over several.  Reading with
    ``states`` touches only those states' folders (partition pruning).
    A ``target`` of the caller's is replaced only with ``mode="overwrite"``.
    """
    mode = mode or ("overwrite" if target is None else "errorifexists")
    target = target or run_dir(spark, "fraud_state_partitioned")
    balanced = card_accounts(spark, folder).hint("rebalance", "state")
    balanced.write.mode(mode).partitionBy("state").parquet(target)
    back = spark.read.schema(CARD_ACCOUNTS).parquet(target)
    if states is not None:
        back = back.filter(F.col("state").isin(*states))
    return back.select(*CARD_ACCOUNTS.names)


# ---------------------------------------------------------------- audits and cleaning

def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether custID identifies the rows: present, null, distinct ids and full rows."""
    return audit_key(card_accounts(spark, folder), KEY)


def dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct account row exactly once."""
    return deduplicated(spark, folder)


def null_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per column after duplicate removal."""
    return fractions(deduplicated(spark, folder))


def gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows per gender code, null as its own group."""
    return deduplicated(spark, folder).groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


def describe_measures(
    spark: SparkSession, folder: str, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Typed summary of the measure columns after duplicate removal."""
    return describe(deduplicated(spark, folder), list(columns))


def moment_panel(spark: SparkSession, folder: str, column: str = "balance") -> DataFrame:
    """Counts, sums, extremes, mean, variances, deviations, skewness, kurtosis
    and an order-free first value of one column after duplicate removal."""
    return panel(deduplicated(spark, folder), column, KEY)


def per_column_aggregates(
    spark: SparkSession,
    folder: str,
    spec: dict[str, str | Sequence[str]] | None = None,
) -> DataFrame:
    """A different named aggregate per column in one pass, after duplicate removal."""
    spec = spec or {"balance": ["mean", "skewness"], "numTrans": "stddev"}
    return aggregate_by_spec(deduplicated(spark, folder), spec)


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the coded columns, a null counting as one value."""
    df = card_accounts(spark, folder)
    return df.agg(
        _distinct_with_null(F.col("state")).alias("states"),
        _distinct_with_null(F.col("fraudRisk")).alias("risk_values"),
        _distinct_with_null(F.col("gender")).alias("genders"),
        F.count_distinct("gender").alias("genders_present"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows before and after duplicate removal, presence, distinct
    values, mean, deviation, extremes and skewness, plus the key surplus.

    The table is read with its declared schema.  custID's distinct values are
    counted before duplicates are removed; the other statistics are taken over
    the distinct rows, and rows before removal are the sum of their copies.
    """
    return column_quality(card_accounts(spark, folder), key=KEY)


# ---------------------------------------------------------------- segments

def risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance, transactions and credit line of fraud and non-fraud rows, in SQL."""
    view = register_view(card_accounts(spark, folder), view_name("fraud"))
    return spark.sql(
        f"SELECT fraudRisk, mean(balance) AS bal, mean(numTrans) AS txn, "
        f"mean(creditLine) AS cl FROM {view} GROUP BY 1"
    ).orderBy("fraudRisk")


def risk_frequency_sql(spark: SparkSession, folder: str, column: str = "fraudRisk") -> DataFrame:
    """Rows per value of ``column``, in SQL grouped by select-list position."""
    view = register_view(card_accounts(spark, folder), view_name("fraud"))
    return spark.sql(f"SELECT DISTINCT {quoted(column)}, count(*) AS FREQ FROM {view} GROUP BY 1")


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: rows, distinct accounts, balance extremes and mean, fraud rate and count.

    A distinct count keeps nearly every row of a task in memory, so it is taken apart
    from the other figures, which would be kept for each account there.
    """
    df = card_accounts(spark, folder)
    ids = in_small_merges(in_small_tasks(df)).select(F.col("state").alias("customer_state"), KEY)
    customers = ids.groupBy("customer_state").agg(F.count_distinct(KEY).alias("customers"))
    figures = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        F.avg("balance").alias("mean_balance"),
        F.avg("fraudRisk").alias("fraud_rate"),
        F.count_if(F.col("fraudRisk") == 1).alias("frauds"),
    )
    return figures.join(customers, F.col("state").eqNullSafe(F.col("customer_state"))).select(
        "state", "accounts", "customers", "min_balance", "max_balance", "mean_balance", "fraud_rate", "frauds"
    )


def high_balance_states(spark: SparkSession, folder: str, threshold: float = 4115) -> DataFrame:
    """States whose mean balance is above ``threshold``: a filter on an aggregate."""
    df = card_accounts(spark, folder)
    return (
        df.groupBy("state")
        .agg(F.avg("balance").alias("avg_balance"))
        .filter(F.col("avg_balance") > threshold)
    )


def min_balance_upper_states(spark: SparkSession, folder: str, above: int = 35) -> DataFrame:
    """Smallest balance per state with a code above ``above``.

    The filter is on the group key, so Spark applies it before grouping.
    """
    df = card_accounts(spark, folder)
    return (
        df.groupBy("state")
        .agg(F.min("balance").alias("min_balance"))
        .filter(F.col("state") > above)
    )


def gender_risk_crosstab(
    spark: SparkSession, folder: str, values: Sequence[object] = RISK_FLAG_VALUES
) -> DataFrame:
    """Gender by fraud flag counts, ordered by gender label."""
    return crosstab(card_accounts(spark, folder), "gender", "fraudRisk", values)


def gender_risk_crosstab_subset(
    spark: SparkSession,
    folder: str,
    state_below: int = 35,
    gender: int = 2,
    values: Sequence[object] = RISK_FLAG_VALUES,
) -> DataFrame:
    """The gender by fraud flag table restricted by state and gender."""
    df = card_accounts(spark, folder)
    subset = df.filter(f"state < {int(state_below)}").filter(f"gender = {int(gender)}")
    return crosstab(subset, "gender", "fraudRisk", values)


def first_account_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the smallest custID and the smallest non-null balance on it."""
    df = card_accounts(spark, folder)
    return df.groupBy("state").agg(
        F.min(KEY).alias("first_custID"),
        first_by_key(F.col(KEY), F.col("balance")).alias("first_balance"),
    )


def gender_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the gender code added as text under its own name."""
    df = card_accounts(spark, folder)
    return df.withColumn("gender_text", as_text(F.col("gender")))


def approx_distinct_customers(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Rows and an estimate of distinct accounts per state, in one pass."""
    df = card_accounts(spark, folder)
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(KEY, rsd).alias("approx_customers"),
    )


def state_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row with its state's row count, fraud rate and mean balance.

    A left join of the rows to the per-state summary.  The summary is stored
    first, so Spark knows its size and broadcasts it without moving the
    accounts; only a summary above the broadcast threshold is shuffled.
    """
    df = card_accounts(spark, folder)
    states = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("state_accounts"),
        F.avg("fraudRisk").alias("state_fraud_rate"),
        F.avg("balance").alias("state_mean_balance"),
    )
    return df.join(stored(states, "state_summary"), "state", "left").select(*df.columns, "state_accounts",
                                                   "state_fraud_rate", "state_mean_balance")


def rate_subtotals(
    spark: SparkSession, folder: str, by: Sequence[str] = ("state", "gender", "cardholder")
) -> DataFrame:
    """Fraud rate by state, gender and cardholder, with every subtotal and the grand total."""
    rates = rates_with_subtotals(card_accounts(spark, folder), by, "fraudRisk")
    return rates.select(
        "grouped_by", *map(col_of, by), F.col("rows").alias("accounts"), F.col("hits").alias("frauds"), F.col("rate").alias("fraud_rate")
    )


def account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The columns in which accounts with the same custID contradict each other.

    Nothing tells which record is newer, so none is preferred.
    """
    return conflicting_values(card_accounts(spark, folder), KEY)


SKETCHED = ("state", "fraudRisk")


def account_sketches(
    spark: SparkSession,
    folder: str,
    name: str = "fraud_account_sketches",
    location: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Store a sketch of the distinct accounts of each state and fraud flag as table ``name``.

    With a ``location`` and ``mode="append"`` a later delivery joins those stored there;
    earlier ones are not read again.  Without a ``location`` the files go to a fresh
    folder and an earlier table of that name is replaced.
    """
    mode = mode or ("overwrite" if location is None else "errorifexists")
    location = location or run_dir(spark, "fraud_account_sketches")
    return save_table(distinct_sketches(card_accounts(spark, folder), SKETCHED, KEY), name, location, mode=mode)


def distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct accounts by state and fraud flag, with every subtotal, from sketches.

    An account can be in several states, so its counts do not add up.  Counts up to
    about 16,000 are exact, larger ones have a standard error of 0.8 %.
    """
    merged = distinct_with_subtotals(account_sketches(spark, folder), SKETCHED)
    return merged.select("grouped_by", *SKETCHED, F.col("rows").alias("records"), F.col("distinct_values").alias("accounts"))


ACCOUNT_MEASURES = ("balance", "numTrans", "numIntlTrans", "creditLine")


def state_outliers(
    spark: SparkSession, folder: str, measures: Sequence[str] = ACCOUNT_MEASURES
) -> DataFrame:
    """Usual range of each measure per state, and the fraud rates outside and inside it."""
    ranges = usual_ranges(card_accounts(spark, folder), "state", measures, "fraudRisk")
    return ranges.withColumnsRenamed({"outlier_rate": "outlier_fraud_rate", "usual_rate": "usual_fraud_rate"})


def account_segments(
    spark: SparkSession, folder: str, segments: int = 5, summary: str | None = None
) -> DataFrame:
    """Each distinct account row with its segment of similar balance, use and credit line.

    Segment 1 has the most rows.  Rows, mean measures and fraud rate of every segment
    are written to the folder ``summary``, by default a fresh one of the job's own.
    """
    accounts = stored(deduplicated(spark, folder), "fraud_distinct_accounts")  # read many times
    divided = with_segment(accounts, ACCOUNT_MEASURES, segments)
    divided.groupBy("segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        *[F.avg(m).alias(f"mean_{m}") for m in ACCOUNT_MEASURES],
        F.avg("fraudRisk").alias("fraud_rate"),
    ).write.parquet(summary or run_dir(spark, "fraud_account_segments"))
    return divided


DECILE_MEASURES = ("balance", "numTrans", "numIntlTrans", "creditLine")


def rate_by_decile(
    spark: SparkSession, folder: str, measures: Sequence[str] = DECILE_MEASURES
) -> DataFrame:
    """Fraud rate and lift per decile of each whole-number measure, after duplicate removal.

    Equal values share a decile, which follows from the share of smaller values;
    missing values form decile 0.  Accounts are first counted per value; the
    counts are then summed in blocks of 65,536 neighbouring values, so no task
    needs all values of a measure.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), col_of(m).cast("int").alias("value")) for m in measures])
    counts = stored(
        deduplicated(spark, folder)
        .select("fraudRisk", F.inline(values))
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("fraudRisk") == 1).alias("frauds"))
        .withColumn("block", F.shiftright("value", 16)),
        "fraud_value_counts",
    )
    measure = Window.partitionBy("measure")
    earlier = measure.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        counts.filter("value is not null")
        .groupBy("measure", "block")
        .agg(F.sum("accounts").alias("n"))
        .select("measure", "block", F.sum("n").over(earlier).alias("in_earlier"), F.sum("n").over(measure).alias("total"))
    )
    in_block = Window.partitionBy("measure", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    deciles = (
        counts.join(blocks, ["measure", "block"], "left")
        .withColumn("smaller", F.coalesce("in_earlier", F.lit(0)) + F.coalesce(F.sum("accounts").over(in_block), F.lit(0)))
        .withColumn("decile", F.expr("cast(if(value is null, 0, 10 * smaller div total + 1) as int)"))
        .groupBy("measure", "decile")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("accounts").alias("accounts"),
            F.sum("frauds").alias("frauds"),
        )
    )
    rate = F.col("frauds") / F.col("accounts")
    overall = F.sum("frauds").over(measure) / F.sum("accounts").over(measure)
    return deciles.select("*", rate.alias("fraud_rate"), F.try_divide(rate, overall).alias("lift"))


# ---------------------------------------------------------------- samples and scoring

def sample_bernoulli(
    spark: SparkSession, folder: str, fraction: float = 0.00001, seed: int = 1999
) -> DataFrame:
    """A seeded random sample without replacement for local inspection."""
    return bernoulli_sample(card_accounts(spark, folder), fraction, seed)


def sample_keyed(
    spark: SparkSession, folder: str, fraction: float = 0.00001, seed: int = 1999
) -> DataFrame:
    """A repeatable sample chosen by a keyed MD5 hash of custID."""
    return keyed_sample(card_accounts(spark, folder), KEY, fraction, seed)


SCORING_NUMERIC = ("gender", "cardholder", "balance", "numTrans", "numIntlTrans", "creditLine")
SCORING_CATEGORICAL = ("state",)


def risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a fraud model on training accounts and score the held-out ones.

    Rows are split by a keyed hash of custID (an id never sits on both
    sides); the model is fitted on training rows only and every held-out
    row, missing features included, gets a probability ``score``.
    """
    df = card_accounts(spark, folder)
    held_out = keyed_test_rows(F.col(KEY))
    test = drop_exact_duplicates(df.filter(held_out))
    # the fit makes several passes over the training rows
    train = drop_exact_duplicates(df.filter(~held_out)).persist()
    model = fit_outcome_model(train, "fraudRisk", SCORING_NUMERIC, SCORING_CATEGORICAL)
    train.unpersist()
    return score_rows(
        model, test, SCORING_NUMERIC, SCORING_CATEGORICAL, keep=(KEY, "fraudRisk")
    )


# ---------------------------------------------------------------- DuckDB SQL of the results

_COLUMNS = [f.name for f in CARD_ACCOUNTS.fields]

CSV_INGEST_SQL = "SELECT * FROM card_accounts"

STATE_RELAYOUT_SQL = "SELECT * FROM card_accounts"

STATE_PARTITIONED_TABLE_SQL = "SELECT * FROM card_accounts"

KEY_AUDIT_SQL = """
SELECT count(*) AS rows, count(custID) AS present_ids, count(*) - count(custID) AS null_ids,
       count(DISTINCT custID) AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT custID FROM card_accounts)) AS distinct_id_values,
       count(custID) - count(DISTINCT custID) AS surplus,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_accounts)) AS distinct_rows
FROM card_accounts
"""

DEDUP_SQL = "SELECT DISTINCT * FROM card_accounts"

NULL_FRACTIONS_SQL = "SELECT " + ", ".join(
    f"1 - count({c}) / nullif(count(*), 0) AS {c}" for c in _COLUMNS
) + " FROM (SELECT DISTINCT * FROM card_accounts)"

GENDER_COUNTS_SQL = """
SELECT gender, count(*) AS count FROM (SELECT DISTINCT * FROM card_accounts) GROUP BY gender
"""

DESCRIBE_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM (SELECT DISTINCT * FROM card_accounts)"
    for c in MEASURES
)

# DuckDB's skewness is the sample-adjusted one; multiplying by (n-2)/sqrt(n(n-1))
# turns it into the population skewness used here.
_POP_SKEW = "skewness({c}) * (count({c}) - 2) / sqrt(count({c}) * (count({c}) - 1))"

MOMENT_PANEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_accounts),
first_id AS (SELECT min(custID) AS k FROM d)
SELECT count(*) AS rows, count(balance) AS n, count(DISTINCT balance) AS n_distinct,
       CAST(sum(balance) AS BIGINT) AS total, CAST(sum(DISTINCT balance) AS BIGINT) AS total_distinct,
       avg(balance) AS mean, min(balance) AS min, max(balance) AS max,
       var_samp(balance) AS var_samp, var_pop(balance) AS var_pop,
       stddev_samp(balance) AS stddev_samp, stddev_pop(balance) AS stddev_pop,
       CASE WHEN var_pop(balance) > 0 THEN {skew} END AS skewness,
       CASE WHEN var_pop(balance) > 0 THEN kurtosis_pop(balance) END AS kurtosis,
       (SELECT min(balance) FROM d, first_id WHERE custID = first_id.k) AS first_value
FROM d
""".format(skew=_POP_SKEW.format(c="balance"))

PER_COLUMN_AGGREGATES_SQL = """
SELECT avg(balance) AS mean_balance,
       CASE WHEN var_pop(balance) > 0 THEN {skew} END AS skewness_balance,
       stddev_samp(numTrans) AS stddev_numTrans
FROM (SELECT DISTINCT * FROM card_accounts)
""".format(skew=_POP_SKEW.format(c="balance"))

DISTINCT_CODES_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT state FROM card_accounts)) AS states,
       (SELECT count(*) FROM (SELECT DISTINCT fraudRisk FROM card_accounts)) AS risk_values,
       (SELECT count(*) FROM (SELECT DISTINCT gender FROM card_accounts)) AS genders,
       (SELECT count(DISTINCT gender) FROM card_accounts) AS genders_present
"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM card_accounts) AS rows_raw,
       count(*) AS rows, count({c}) AS present, 1 - count({c}) / nullif(count(*), 0) AS null_fraction,
       count(DISTINCT {c}) AS distinct_values, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
       CASE WHEN var_pop({c}) > 0 THEN {_POP_SKEW.format(c=c)} END AS skewness,
       {"count(custID) - count(DISTINCT custID)" if c == KEY else "CAST(NULL AS BIGINT)"} AS key_surplus
FROM (SELECT DISTINCT * FROM card_accounts)"""
    for c in _COLUMNS
)

RISK_PROFILE_SQL = """
SELECT fraudRisk, avg(balance) AS bal, avg(numTrans) AS txn, avg(creditLine) AS cl
FROM card_accounts GROUP BY fraudRisk ORDER BY fraudRisk
"""

RISK_FREQUENCY_SQL = "SELECT fraudRisk, count(*) AS FREQ FROM card_accounts GROUP BY fraudRisk"

STATE_SCORECARD_SQL = """
SELECT state, count(*) AS accounts, count(DISTINCT custID) AS customers,
       min(balance) AS min_balance, max(balance) AS max_balance, avg(balance) AS mean_balance,
       avg(fraudRisk) AS fraud_rate, count(*) FILTER (WHERE fraudRisk = 1) AS frauds
FROM card_accounts GROUP BY state
"""

HIGH_BALANCE_STATES_SQL = """
SELECT state, avg(balance) AS avg_balance FROM card_accounts GROUP BY state
HAVING avg(balance) > 4115
"""

MIN_BALANCE_UPPER_STATES_SQL = """
SELECT state, min(balance) AS min_balance FROM card_accounts WHERE state > 35 GROUP BY state
"""

GENDER_RISK_CROSSTAB_SQL = """
SELECT coalesce(CAST(gender AS VARCHAR), 'null') AS gender_fraudRisk,
       count(*) FILTER (WHERE fraudRisk = 0) AS "0", count(*) FILTER (WHERE fraudRisk = 1) AS "1"
FROM card_accounts GROUP BY 1 ORDER BY 1
"""

GENDER_RISK_CROSSTAB_SUBSET_SQL = """
SELECT coalesce(CAST(gender AS VARCHAR), 'null') AS gender_fraudRisk,
       count(*) FILTER (WHERE fraudRisk = 0) AS "0", count(*) FILTER (WHERE fraudRisk = 1) AS "1"
FROM card_accounts WHERE state < 35 AND gender = 2 GROUP BY 1 ORDER BY 1
"""

FIRST_ACCOUNT_PER_STATE_SQL = """
WITH firsts AS (SELECT state, min(custID) AS first_custID FROM card_accounts GROUP BY state)
SELECT f.state, f.first_custID,
       (SELECT min(balance) FROM card_accounts c
        WHERE c.state = f.state AND c.custID = f.first_custID) AS first_balance
FROM firsts f
"""

GENDER_AS_TEXT_SQL = "SELECT *, CAST(gender AS VARCHAR) AS gender_text FROM card_accounts"

# Keep a row when the first eight hex digits of MD5('1999:<custID>') are below
# round(0.00001 * 2^32) = 42950.
SAMPLE_KEYED_SQL = """
SELECT * FROM card_accounts
WHERE CAST('0x' || substr(md5('1999:' || CAST(custID AS VARCHAR)), 1, 8) AS UBIGINT) < 42950
"""

STATE_CONTEXT_SQL = """
SELECT a.*, s.state_accounts, s.state_fraud_rate, s.state_mean_balance
FROM card_accounts a LEFT JOIN (
  SELECT state, count(*) AS state_accounts, avg(fraudRisk) AS state_fraud_rate,
         avg(balance) AS state_mean_balance
  FROM card_accounts GROUP BY state) s ON a.state = s.state
"""

RATE_BY_DECILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_accounts),
long AS ({values}),
placed AS (
  SELECT *, CASE WHEN v IS NULL THEN 0 ELSE
    10 * (rank() OVER (PARTITION BY measure, v IS NULL ORDER BY v) - 1)
      // count(*) OVER (PARTITION BY measure, v IS NULL) + 1 END AS decile
  FROM long)
SELECT measure, CAST(decile AS INTEGER) AS decile, min(v) AS low, max(v) AS high, count(*) AS accounts,
       count(*) FILTER (WHERE fraudRisk = 1) AS frauds, avg(fraudRisk) AS fraud_rate,
       avg(fraudRisk) / nullif((SELECT avg(fraudRisk) FROM d), 0) AS lift
FROM placed GROUP BY measure, decile
""".format(values=" UNION ALL ".join(f"SELECT '{m}' AS measure, {m} AS v, fraudRisk FROM d" for m in DECILE_MEASURES))

RATE_SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(cardholder) = 0 THEN 'cardholder' END) AS grouped_by,
       state, gender, cardholder, count(*) AS accounts,
       count(*) FILTER (WHERE fraudRisk = 1) AS frauds, avg(fraudRisk) AS fraud_rate
FROM card_accounts GROUP BY CUBE (state, gender, cardholder)
"""

#: Exact counts, which the job gives on small tables.
DISTINCT_ACCOUNTS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(fraudRisk) = 0 THEN 'fraudRisk' END) AS grouped_by,
       state, fraudRisk, count(*) AS records, count(DISTINCT custID) AS accounts
FROM card_accounts GROUP BY CUBE (state, fraudRisk)
"""

ACCOUNT_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_accounts), long AS ({values})
SELECT custID, column_name, count(DISTINCT v) AS distinct_values, min(v) AS low, max(v) AS high,
       bool_or(v IS NULL) AS missing, count(*) AS versions
FROM long GROUP BY custID, column_name
HAVING count(DISTINCT v) > 1 OR count(DISTINCT v) = 1 AND bool_or(v IS NULL)
""".format(values=" UNION ALL ".join(f"SELECT custID, '{c}' AS column_name, {c} AS v FROM d" for c in _COLUMNS if c != KEY))

STATE_OUTLIERS_SQL = """
WITH long AS ({values}),
quartiles AS (
  SELECT state, measure, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY state, measure),
limits AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_limit, q3 + 1.5 * (q3 - q1) AS high_limit FROM quartiles)
SELECT state, measure, n, q1, median, q3, low_limit, high_limit,
       count(*) FILTER (WHERE v < low_limit OR v > high_limit) AS outliers,
       avg(fraudRisk) FILTER (WHERE v < low_limit OR v > high_limit) AS outlier_fraud_rate,
       avg(fraudRisk) FILTER (WHERE v BETWEEN low_limit AND high_limit) AS usual_fraud_rate
FROM long JOIN limits USING (state, measure) GROUP BY ALL
""".format(values=" UNION ALL ".join(f"SELECT state, '{m}' AS measure, {m} AS v, fraudRisk FROM card_accounts" for m in ACCOUNT_MEASURES))
