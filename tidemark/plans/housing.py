"""Jobs over the census housing-block table: filters, projections, bands,
profiles, sorted and top-k views, and a JSON Lines export.

Each job is ``job(spark, folder, **parameters) -> DataFrame`` and reads
``housing_blocks.parquet`` from ``folder`` with its declared schema.  The
table has no key; repeated rows count as often as they occur.  NaN is a
value, not a null, and sorts above every number, as in Spark.

Filters and projections here are plain column expressions, so Spark pushes
the predicates into the Parquet scan and reads only the columns used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.functions.numeric import bands, is_finite, safe_ratio, threshold_flag
from tidemark.operators.nearby import sums_nearby
from tidemark.operators.profile import (
    correlations as correlate,
    describe as describe_columns,
    nan_counts as count_nans,
    null_counts as count_nulls,
    schema_report,
    summary_table,
)
from tidemark.operators.scoring import estimate_values, fit_value_model
from tidemark.session import run_dir
from tidemark.sources.files import write_json_lines
from tidemark.sources.tables import housing_blocks, table_path

INCOME_EDGES = (3, 5)


def _banded(df: DataFrame, edges: Sequence[float] = INCOME_EDGES) -> DataFrame:
    return df.withColumn("Room_cat", bands(F.col("median_income"), edges))


def income_band_export(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    edges: Sequence[float] = INCOME_EDGES,
    mode: str = "errorifexists",
) -> DataFrame:
    """Band blocks by median income, export every block with its band as JSON
    Lines, and return the blocks per band.

    The export refuses an existing target unless ``mode`` is ``overwrite``.
    The band counts are a second, narrow scan that reads one column.
    """
    target = target or run_dir(spark, "housing_income_bands")
    blocks = housing_blocks(spark, folder)
    write_json_lines(_banded(blocks, edges), target, mode=mode)
    return (
        _banded(blocks, edges)
        .groupBy("Room_cat")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("Room_cat")
    )


def income_flag(spark: SparkSession, folder: str, threshold: float = 2) -> DataFrame:
    """Every block with ``inc_cat`` 1 when median income is above ``threshold``."""
    df = housing_blocks(spark, folder)
    return df.select("*", threshold_flag(F.col("median_income"), threshold).alias("inc_cat"))


def small_households(spark: SparkSession, folder: str, below: float = 200) -> DataFrame:
    """Blocks with fewer than ``below`` households."""
    return housing_blocks(spark, folder).filter(F.col("households") < below)


def population_match(
    spark: SparkSession, folder: str, values: Sequence[float] = (227.0,)
) -> DataFrame:
    """Blocks whose population equals one of ``values``."""
    return housing_blocks(spark, folder).filter(F.col("population").isin(*values))


def income_between(
    spark: SparkSession, folder: str, low: float = 2, high: float = 24
) -> DataFrame:
    """Blocks with ``low <= median_income <= high``."""
    return housing_blocks(spark, folder).filter(F.col("median_income").between(low, high))


def rooms_shifted(spark: SparkSession, folder: str, shift: float = 100) -> DataFrame:
    """Block location with total rooms shifted by ``shift``."""
    df = housing_blocks(spark, folder)
    return df.select(
        "longitude", "latitude", (F.col("total_rooms") + shift).alias(f"rooms_plus_{shift:g}")
    )


def blocks_per_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks at each longitude."""
    df = housing_blocks(spark, folder)
    return df.groupBy("longitude").agg(F.count(F.lit(1)).alias("count"))


def income_per_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Mean median income at each longitude."""
    df = housing_blocks(spark, folder)
    return df.groupBy("longitude").agg(F.avg("median_income").alias("avg_median_income"))


def top_rooms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` blocks with the most rooms, ranked.

    Ties are broken by the other columns in table order, so the ranking is
    repeatable.  Spark keeps only the running top k per partition.
    """
    df = housing_blocks(spark, folder)
    rest = [c for c in df.columns if c != "total_rooms"]
    order = [F.col("total_rooms").desc_nulls_last()] + [col_of(c).asc_nulls_first() for c in rest]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns).orderBy("rank")


def income_value_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Every block with ``New``, median income over median house value."""
    df = housing_blocks(spark, folder)
    return df.withColumn("New", safe_ratio(F.col("median_income"), F.col("median_house_value")))


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Typed count, mean, sample deviation, minimum and maximum of every column."""
    return describe_columns(housing_blocks(spark, folder))


def summary_slice(
    spark: SparkSession,
    folder: str,
    stats: Sequence[str] = ("count", "mean", "stddev"),
    columns: Sequence[str] = ("median_income", "median_house_value"),
) -> DataFrame:
    """Chosen statistics of chosen columns from the wide summary table."""
    return summary_table(housing_blocks(spark, folder), list(columns), list(stats))


def nan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NaN values per column, in one row."""
    return count_nans(housing_blocks(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null values per column, in one row and one pass."""
    return count_nulls(housing_blocks(spark, folder))


def schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of each column, and the width."""
    return schema_report(spark.read.parquet(table_path(folder, "housing_blocks")))


def sorted_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks by total bedrooms ascending, nulls first.

    A row id taken before the sort breaks ties, which lets the range
    partitioner split a very frequent value (or the nulls) over several
    partitions instead of sending it all to one task.
    """
    df = housing_blocks(spark, folder)
    return (
        df.withColumn("_row", F.monotonically_increasing_id())
        .orderBy(F.col("total_bedrooms").asc_nulls_first(), "_row")
        .drop("_row")
    )


def column_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Add the income-to-value ratio column and drop it again."""
    df = housing_blocks(spark, folder)
    widened = df.withColumn(
        "New", safe_ratio(F.col("median_income"), F.col("median_house_value"))
    )
    return widened.drop("New")


def band_profile(
    spark: SparkSession, folder: str, edges: Sequence[float] = INCOME_EDGES, old_age: float = 50
) -> DataFrame:
    """Per income band: blocks, mean house value, rooms per household and the
    share of blocks with a median age of at least ``old_age``.

    House values that are null, NaN or 0 are left out of the mean; rooms per
    household is a ratio of sums over blocks with both counts present.
    """
    df = _banded(housing_blocks(spark, folder), edges)
    value = F.col("median_house_value")
    valid_value = value.isNotNull() & ~F.isnan(value) & (value != 0)
    both = F.col("total_rooms").isNotNull() & F.col("households").isNotNull()
    age = F.col("housing_median_age")
    return df.groupBy("Room_cat").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg(F.when(valid_value, value)).alias("mean_house_value"),
        safe_ratio(
            F.sum(F.when(both, F.col("total_rooms"))), F.sum(F.when(both, F.col("households")))
        ).alias("rooms_per_household"),
        F.avg((age >= old_age).cast("double")).alias("old_share"),
    )


def value_by_band_and_age(
    spark: SparkSession, folder: str, edges: Sequence[float] = INCOME_EDGES, years: int = 10
) -> DataFrame:
    """Blocks and mean house value per income band and housing-age band.

    ``age_from`` is the band's first year; a missing age is a band of its own.
    House values that are null, NaN or 0 are left out of the mean.
    """
    age, value = F.col("housing_median_age"), F.col("median_house_value")
    age_from = F.when(is_finite(age), F.floor(age / years) * years).cast("int")
    return (
        _banded(housing_blocks(spark, folder), edges)
        .groupBy("Room_cat", age_from.alias("age_from"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.avg(F.when(~F.isnan(value) & (value != 0), value)).alias("mean_house_value"),
        )
    )


def correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of columns over the rows where both are finite."""
    return correlate(housing_blocks(spark, folder))


def nearby_values(spark: SparkSession, folder: str, km: float = 5.0) -> DataFrame:
    """Every block with the mean house value of the other blocks within ``km`` kilometres.

    A value is known when it is finite and above 0; only known values count, and a
    block is never its own neighbour, but its exact repeats are.
    """
    df = housing_blocks(spark, folder)
    value = F.col("median_house_value")
    known = F.when(is_finite(value) & (value > 0), value)
    around = sums_nearby(df, "longitude", "latitude", known, km)
    own = known.isNotNull().cast("int")
    others = F.when(F.col("nearby_n") > own, F.col("nearby_n") - own).otherwise(0)
    mean = F.when(others > 0, (F.col("nearby_sum") - F.coalesce(known, F.lit(0.0))) / others)
    return df.join(around, ["longitude", "latitude"], "left").select(
        *df.columns, others.alias("neighbours"), mean.alias("nearby_value"), (known / mean).alias("value_ratio")
    )


def value_estimates(spark: SparkSession, folder: str, training_rows: int = 1_000_000) -> DataFrame:
    """Estimated house value of every block whose population is a multiple of 5.

    A random forest learns from the other blocks with a known value, of which a
    hash picks about ``training_rows`` if there are more.  Missing attributes are
    a value of their own to the trees.  Without any block to learn from the
    estimate is 0.
    """
    df = housing_blocks(spark, folder)
    value = F.col("median_house_value")
    attributes = [c for c in df.columns if c != "median_house_value"]
    held_out = F.coalesce(F.col("population") % 5 == 0, F.lit(False))
    usable = df.filter(~held_out & is_finite(value) & (value != 0))
    n = usable.count()
    if not n:
        return df.filter(held_out).withColumn("estimate", F.lit(0.0))
    chance = F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)) / 1_000_000
    model = fit_value_model(usable.filter(chance < training_rows / n), "median_house_value", attributes)
    return estimate_values(model, df.filter(held_out), attributes, "estimate")


# ---------------------------------------------------------------- DuckDB SQL of the results

_COLUMNS = (
    "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
    "population", "households", "median_income", "median_house_value",
)

_BAND = "CASE WHEN median_income > 5 THEN 3 WHEN median_income > 3 THEN 2 ELSE 1 END"

INCOME_BAND_EXPORT_SQL = f"""
SELECT {_BAND} AS Room_cat, count(*) AS count FROM housing_blocks GROUP BY 1 ORDER BY 1
"""

INCOME_FLAG_SQL = """
SELECT *, CASE WHEN median_income > 2 THEN 1 ELSE 0 END AS inc_cat FROM housing_blocks
"""

SMALL_HOUSEHOLDS_SQL = "SELECT * FROM housing_blocks WHERE households < 200"

POPULATION_MATCH_SQL = "SELECT * FROM housing_blocks WHERE population IN (227.0)"

INCOME_BETWEEN_SQL = "SELECT * FROM housing_blocks WHERE median_income BETWEEN 2 AND 24"

ROOMS_SHIFTED_SQL = """
SELECT longitude, latitude, total_rooms + 100 AS rooms_plus_100 FROM housing_blocks
"""

BLOCKS_PER_LONGITUDE_SQL = """
SELECT longitude, count(*) AS count FROM housing_blocks GROUP BY longitude
"""

INCOME_PER_LONGITUDE_SQL = """
SELECT longitude, avg(median_income) AS avg_median_income FROM housing_blocks GROUP BY longitude
"""

TOP_ROOMS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, * FROM housing_blocks
WINDOW w AS (ORDER BY total_rooms DESC NULLS LAST, longitude ASC NULLS FIRST,
             latitude ASC NULLS FIRST, housing_median_age ASC NULLS FIRST,
             total_bedrooms ASC NULLS FIRST, population ASC NULLS FIRST,
             households ASC NULLS FIRST, median_income ASC NULLS FIRST,
             median_house_value ASC NULLS FIRST)
ORDER BY rank LIMIT 10
"""

INCOME_VALUE_RATIO_SQL = """
SELECT *, CASE WHEN median_house_value = 0 THEN NULL
               ELSE median_income / median_house_value END AS New
FROM housing_blocks
"""

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM housing_blocks"
    for c in _COLUMNS
)

SUMMARY_SLICE_SQL = """
SELECT 'count' AS summary, CAST(count(median_income) AS DOUBLE) AS median_income,
       CAST(count(median_house_value) AS DOUBLE) AS median_house_value FROM housing_blocks
UNION ALL
SELECT 'mean', avg(median_income), avg(median_house_value) FROM housing_blocks
UNION ALL
SELECT 'stddev', stddev_samp(median_income), stddev_samp(median_house_value) FROM housing_blocks
"""

NAN_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE isnan({c})) AS {c}" for c in _COLUMNS
) + " FROM housing_blocks"

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in _COLUMNS
) + " FROM housing_blocks"

SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, 'double' AS data_type, "
    f"true AS nullable, CAST({len(_COLUMNS)} AS INTEGER) AS width"
    for i, c in enumerate(_COLUMNS)
)

SORTED_BY_BEDROOMS_SQL = """
SELECT * FROM housing_blocks ORDER BY total_bedrooms ASC NULLS FIRST
"""

COLUMN_ROUNDTRIP_SQL = "SELECT * FROM housing_blocks"

BAND_PROFILE_SQL = f"""
SELECT {_BAND} AS Room_cat, count(*) AS blocks,
       avg(median_house_value) FILTER (WHERE median_house_value IS NOT NULL
                                      AND NOT isnan(median_house_value)
                                      AND median_house_value <> 0) AS mean_house_value,
       sum(total_rooms) FILTER (WHERE total_rooms IS NOT NULL AND households IS NOT NULL)
         / nullif(sum(households) FILTER (WHERE total_rooms IS NOT NULL
                                          AND households IS NOT NULL), 0) AS rooms_per_household,
       avg(CASE WHEN housing_median_age >= 50 THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE housing_median_age IS NOT NULL) AS old_share
FROM housing_blocks GROUP BY 1
"""

VALUE_BY_BAND_AND_AGE_SQL = f"""
SELECT {_BAND} AS Room_cat,
       CAST(CASE WHEN isfinite(housing_median_age) THEN floor(housing_median_age / 10) * 10 END AS INTEGER) AS age_from,
       count(*) AS blocks,
       avg(median_house_value) FILTER (WHERE NOT isnan(median_house_value) AND median_house_value <> 0) AS mean_house_value
FROM housing_blocks GROUP BY 1, 2
"""

CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM housing_blocks WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(_COLUMNS, 2)
)

NEARBY_VALUES_SQL = """
WITH blocks AS (
  SELECT *, row_number() OVER () AS id,
         CASE WHEN isfinite(median_house_value) AND median_house_value > 0 THEN median_house_value END AS known
  FROM housing_blocks),
places AS (
  SELECT id, radians(longitude) AS x, radians(latitude) AS y, known FROM blocks
  WHERE isfinite(longitude) AND isfinite(latitude)),
around AS (
  SELECT a.id, count(*) AS n, avg(b.known) AS mean
  FROM places a JOIN places b ON b.y BETWEEN a.y - 0.0008 AND a.y + 0.0008 AND a.id <> b.id AND b.known IS NOT NULL
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2))) <= 5
  GROUP BY a.id)
SELECT {columns}, coalesce(n, 0) AS neighbours, mean AS nearby_value, known / mean AS value_ratio
FROM blocks LEFT JOIN around USING (id)
""".format(columns=", ".join(_COLUMNS))
