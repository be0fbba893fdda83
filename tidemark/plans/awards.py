"""Jobs over the crowd-judged award-winner table.

Each job is ``job(spark, folder, **parameters) -> DataFrame`` and reads
``award_winners.parquet`` from ``folder`` with its declared schema.  Rows are
used as stored: repeats and re-judged copies of a unit count as often as they
occur unless a job says it removes them.

Birth years come from free-text dates (see ``tidemark.functions.dates``):
the four-digit form ``d-MMM-yyyy`` first, else the two-digit form read as
19yy.  Age at award is the award year less that birth year.

Where a result can be stated in SQL, a DuckDB query over the same table sits
beside the job as ``<NAME>_SQL``; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import col_of
from tidemark.functions.dates import (
    OUTCOME_UNPARSED,
    age_at,
    birth_year,
    birth_year_sql,
    four_digit_year,
    parse_outcome,
    year_was_repaired,
)
from tidemark.functions.places import REGION_OVERRIDES, city, region, region_with_overrides
from tidemark.operators import dependencies
from tidemark.operators.frequency import crosstab_cells, top_values, value_counts
from tidemark.operators.keys import (
    COPIES,
    distinct_rows_with_copies,
    drop_exact_duplicates,
    first_row_per_key,
    repeated_keys,
)
from tidemark.operators.layout import repeat_rows
from tidemark.operators.profile import describe, null_counts_by_column, schema_report, summary_with_texts
from tidemark.operators.sampling import table_sample_sql
from tidemark.operators.similar_texts import similar_values
from tidemark.operators.validity import periods
from tidemark.session import run_dir, view_name
from tidemark.sources.catalog import register_view, save_split_table, save_table
from tidemark.sources.files import read_csv, write_csv
from tidemark.sources.schemas import AWARD_WINNERS
from tidemark.sources.tables import award_winners, table_path

CENTURY = 1900

# Columns added by the cleaning job, in order.
CLEANED_SCHEMA = T.StructType(
    AWARD_WINNERS.fields
    + [
        T.StructField("BYR", T.IntegerType(), True),
        T.StructField("Age", T.IntegerType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("ST", T.StringType(), True),
        T.StructField("STE", T.StringType(), True),
    ]
)


def with_birth_year(df: DataFrame, century: int = CENTURY) -> DataFrame:
    """Add ``BYR`` (repaired birth year) and ``Age`` (award year less BYR)."""
    byr = birth_year(F.col("date_of_birth"), century)
    return df.withColumns(
        {"BYR": byr, "Age": age_at(F.col("year_of_award"), byr)}
    )


def with_place(
    df: DataFrame, overrides: Mapping[str, str] = REGION_OVERRIDES
) -> DataFrame:
    """Add ``city``, ``ST`` (region, patched by ``overrides``) and ``STE`` (upper case)."""
    place = F.col("birthplace")
    st = region_with_overrides(place, overrides)
    return df.withColumns({"city": city(place), "ST": st, "STE": F.upper(st)})


def _age_stats(age: str = "Age") -> list:
    a = F.col(age)
    return [
        F.count(F.lit(1)).alias("n"),
        F.count(a).alias("n_dated"),
        F.avg(a).alias("mean_age"),
        F.min(a).alias("min_age"),
        F.max(a).alias("max_age"),
    ]


# ---------------------------------------------------------------- birth years

def birth_year_repair(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Each row's unit id, date text and repaired birth year ``BYR``."""
    df = award_winners(spark, folder)
    return df.select(
        "unit_id", "date_of_birth", birth_year(F.col("date_of_birth"), century).alias("BYR")
    )


def birth_year_repair_in_sql(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """``birth_year_repair`` written as Spark SQL over a named view."""
    view = register_view(award_winners(spark, folder), view_name("awards"))
    return spark.sql(
        f"SELECT unit_id, date_of_birth, {birth_year_sql('date_of_birth', century)} AS BYR "
        f"FROM {view}"
    )


def age_by_race(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Rows, dated rows and mean, minimum and maximum age at award per race group.

    The race value is taken exactly as stored; null is its own group.
    """
    df = with_birth_year(award_winners(spark, folder), century)
    return df.groupBy(F.col("race_ethnicity").alias("race")).agg(*_age_stats())


def age_by_award(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Age statistics per award category, with the rows needing the two-digit repair."""
    df = award_winners(spark, folder)
    df = with_birth_year(df, century).withColumn(
        "_repaired", year_was_repaired(F.col("date_of_birth"))
    )
    n, n_dated, mean_age, min_age, max_age = _age_stats()
    return df.groupBy("award").agg(
        n, n_dated, F.count_if(F.col("_repaired")).alias("repaired"), mean_age, min_age, max_age
    )


def age_range(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Smallest and largest age at award over all rows."""
    df = with_birth_year(award_winners(spark, folder), century)
    return df.agg(F.min("Age").alias("min_age"), F.max("Age").alias("max_age"))


def age_over(
    spark: SparkSession, folder: str, limit: int = 100, century: int = CENTURY
) -> DataFrame:
    """Rows whose age at award is above ``limit``: an implausibility audit."""
    df = with_birth_year(award_winners(spark, folder), century)
    return df.filter(F.col("Age") > limit).select(
        "unit_id", "date_of_birth", "BYR", "year_of_award", "Age"
    )


def birth_period(
    spark: SparkSession, folder: str, split_year: int = 1900, century: int = CENTURY
) -> DataFrame:
    """Distinct units born after ``split_year`` ('1900+') and the rest ('<1900').

    A null birth year, and the split year itself, fall in '<1900'.
    """
    df = with_birth_year(award_winners(spark, folder), century)
    period = F.when(F.col("BYR") > split_year, F.lit(f"{split_year}+")).otherwise(
        F.lit(f"<{split_year}")
    )
    return df.groupBy(period.alias("PRD")).agg(F.count_distinct("unit_id").alias("_FREQ_"))


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct texts per parse outcome of the birth-date text."""
    df = award_winners(spark, folder)
    return df.groupBy(parse_outcome(F.col("date_of_birth")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date_of_birth").alias("distinct_texts"),
    )


def unparsed_date_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts, as stored, that neither date form reads, with their rows."""
    df = award_winners(spark, folder)
    return (
        df.filter(parse_outcome(F.col("date_of_birth")) == OUTCOME_UNPARSED)
        .groupBy("date_of_birth")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def births_by_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Rows per four-digit birth year for the ``k`` latest years (null last)."""
    df = award_winners(spark, folder)
    return (
        df.groupBy(four_digit_year(F.col("date_of_birth")).alias("birth_year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("birth_year").desc_nulls_last())
        .limit(k)
    )


def recency_flag(spark: SparkSession, folder: str, after_year: int = 1884) -> DataFrame:
    """Rows per flag: 1 if the four-digit birth year is after ``after_year``, else 0."""
    df = award_winners(spark, folder)
    flag = F.when(four_digit_year(F.col("date_of_birth")) > after_year, F.lit(1)).otherwise(
        F.lit(0)
    )
    return df.groupBy(flag.alias("recency")).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- places

def place_cleanup(
    spark: SparkSession, folder: str, overrides: Mapping[str, str] = REGION_OVERRIDES
) -> DataFrame:
    """Birthplace split into city and region, patched and upper-cased."""
    df = with_place(award_winners(spark, folder), overrides)
    return df.select("unit_id", "birthplace", "city", "ST", "STE")


def places_without_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct birthplaces with no region piece, with the city read from them."""
    df = award_winners(spark, folder)
    place = F.col("birthplace")
    return (
        df.filter(region(place).isNull())
        .select("birthplace", city(place).alias("city"))
        .distinct()
    )


def top_birth_regions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw regions (trimmed, not patched), ranked."""
    df = award_winners(spark, folder).select(region(F.col("birthplace")).alias("ST"))
    return top_values(df, "ST", k)


# ---------------------------------------------------------------- files and tables

#: Rows in one exported CSV file, about 100 MB.
EXPORT_ROWS = 250_000


def cleaned_csv_roundtrip(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    century: int = CENTURY,
    mode: str | None = None,
) -> DataFrame:
    """Write the cleaned rows as headed CSV, replacing earlier output, and reload them.

    The rows gain ``BYR``, ``Age``, ``city``, ``ST`` and ``STE``.  The reload
    uses the declared schema, so values and types come back unchanged.
    Without ``target`` the job writes a fresh folder of its own in overwrite
    mode; a ``target`` of the caller's is replaced only with
    ``mode="overwrite"`` and otherwise must not exist yet.
    """
    mode = mode or ("overwrite" if target is None else "errorifexists")
    target = target or run_dir(spark, "award_cleaned_csv")
    cleaned = with_place(with_birth_year(award_winners(spark, folder), century))
    write_csv(cleaned, target, header=True, mode=mode, rows_per_file=EXPORT_ROWS)
    return read_csv(spark, target, CLEANED_SCHEMA, header=True)


def raw_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the table as header-less CSV into a new folder and read it back.

    The write refuses an existing target and leaves it untouched.
    """
    target = target or run_dir(spark, "award_raw_csv")
    write_csv(award_winners(spark, folder), target, header=False, rows_per_file=EXPORT_ROWS)
    return read_csv(spark, target, AWARD_WINNERS, header=False)


def modern_table(
    spark: SparkSession,
    folder: str,
    name: str = "award_modern",
    location: str | None = None,
    after_year: int = 1900,
    mode: str | None = None,
) -> DataFrame:
    """Store rows with an award year after ``after_year`` as table ``name``.

    Without ``location`` the files go to a fresh folder of the job's own and
    an earlier table of that name is replaced; with a ``location`` of the
    caller's, replacing needs ``mode="overwrite"``.
    """
    mode = mode or ("overwrite" if location is None else "errorifexists")
    location = location or run_dir(spark, "award_modern_table")
    df = award_winners(spark, folder)
    return save_table(df.filter(F.col("year_of_award") > after_year), name, location, mode=mode)


def validated_load(
    spark: SparkSession,
    folder: str,
    name: str = "award_sound",
    quarantine: str = "award_quarantine",
    location: str | None = None,
    oldest: int = 100,
    century: int = CENTURY,
) -> DataFrame:
    """Load each distinct row into table ``name``, or into ``quarantine`` with a ``reason``.

    A row is set aside when its age at award cannot be told or is not between 0 and
    ``oldest``.  Returns both tables together.  Earlier tables of these names are
    replaced; their files stay.
    """
    age = F.col("Age")
    judged = with_birth_year(drop_exact_duplicates(award_winners(spark, folder)), century).withColumn(
        "reason",
        F.when(F.col("BYR").isNull(), "no birth year")
        .when(F.col("year_of_award").isNull(), "no award year")
        .when(age < 0, "born after award")
        .when(age > oldest, f"age over {oldest}"),
    )
    tables = save_split_table(judged, F.col("reason").isNull(), name, quarantine, location or run_dir(spark, "award_validated_load"))
    return tables[0].unionByName(tables[1])


# ---------------------------------------------------------------- audits

def quality_report(
    spark: SparkSession, folder: str, null_columns: slice = slice(3, 6)
) -> DataFrame:
    """One-row audit: id counts, exact-duplicate removal, records ignoring the id,
    and missing fractions of the columns in ``null_columns`` (by position).

    Everything after removal is computed over the distinct rows; the row
    count before removal is the sum of their copies, so the table is grouped
    once.
    """
    df = award_winners(spark, folder)
    unit = F.col("unit_id")
    grouped = distinct_rows_with_copies(df)
    # Distinct records without the id: a scalar subquery over the same
    # grouping, so the main aggregate keeps a single distinct count.
    ignoring_id = grouped.select(*[col_of(c) for c in df.columns if c != "unit_id"]).distinct()
    records_ignoring_id = ignoring_id.select(F.count(F.lit(1))).scalar()
    distinct_ids = F.count_distinct(unit)
    rows = F.count(F.lit(1))
    fractions = [
        (F.lit(1.0) - F.try_divide(F.count(col_of(c)), rows)).alias(f"null_fraction_{c}")
        for c in df.columns[null_columns]
    ]
    return grouped.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_raw"),
        (distinct_ids + F.coalesce(F.max(unit.isNull().cast("int")), F.lit(0))).alias(
            "distinct_id_values_raw"
        ),
        rows.alias("rows"),
        F.count(unit).alias("present_ids"),
        distinct_ids.alias("distinct_ids"),
        records_ignoring_id.alias("records_ignoring_id"),
        *fractions,
    )


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Unit ids on two or more rows, with rows and distinct versions."""
    return repeated_keys(award_winners(spark, folder), "unit_id")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column, all columns in one pass."""
    return null_counts_by_column(award_winners(spark, folder))


def describe_columns(
    spark: SparkSession, folder: str, columns: Sequence[str] = ("year_of_award", "unit_id")
) -> DataFrame:
    """Typed count, mean, sample deviation, minimum and maximum per chosen column."""
    return describe(award_winners(spark, folder), list(columns))


def schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of each column, and the width."""
    return schema_report(spark.read.parquet(table_path(folder, "award_winners")))


def columns_by_position(
    spark: SparkSession, folder: str, start: int = 1, end: int = 7
) -> DataFrame:
    """The columns at zero-based positions ``start`` (inclusive) to ``end``."""
    df = award_winners(spark, folder)
    return df.select(*[col_of(c) for c in df.columns[start:end]])


def units_without_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no known gold answer for race."""
    return award_winners(spark, folder).filter(F.col("race_ethnicity_gold").isNull())


def race_with_gold_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per row, the gold race answer when present, else the crowd answer."""
    df = award_winners(spark, folder)
    return df.select(
        "unit_id",
        "race_ethnicity",
        "race_ethnicity_gold",
        F.coalesce("race_ethnicity_gold", "race_ethnicity").alias("race_final"),
    )


# ---------------------------------------------------------------- frequencies

def unit_states(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per unit state."""
    df = award_winners(spark, folder)
    return df.groupBy("unit_state").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_units(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Rows and estimated distinct units and winners per award category.

    HyperLogLog++ sketches merge across partitions, so the cost is one pass
    with constant memory per group, whatever the volume.
    """
    df = award_winners(spark, folder)
    return df.groupBy("award").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unit_id", rsd).alias("approx_units"),
        F.approx_count_distinct("person", rsd).alias("approx_persons"),
    )


def orientation_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sexual orientation value, most frequent first."""
    return value_counts(award_winners(spark, folder), "sexual_orientation")


def religion_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per religion value, most frequent first, and the number of values.

    The number of values is a scalar subquery over the grouped counts, so it
    is computed once and attached without moving the groups to one task.
    """
    counts = value_counts(award_winners(spark, folder), "religion")
    distinct = counts.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("distinct_religions", distinct)


def religion_orientation_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Religion by sexual orientation counts, every label pair, empty cells as 0."""
    cells = crosstab_cells(award_winners(spark, folder), "religion", "sexual_orientation")
    return cells.select("religion", "sexual_orientation", "n")


def religion_race_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Religion by race counts, every label pair, empty cells as 0."""
    cells = crosstab_cells(award_winners(spark, folder), "religion", "race_ethnicity")
    return cells.select("religion", "race_ethnicity", "n")


def race_confidence_age(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Mean race-answer confidence and mean age at award per race group."""
    df = with_birth_year(award_winners(spark, folder), century)
    return df.groupBy("race_ethnicity").agg(
        F.avg("race_ethnicity_confidence").alias("mean_confidence"),
        F.avg("Age").alias("mean_age"),
    )


def state_religion_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean religion-answer confidence per unit state."""
    df = award_winners(spark, folder)
    return df.groupBy("unit_state").agg(
        F.avg("religion_confidence").alias("mean_religion_confidence")
    )


# ---------------------------------------------------------------- SQL over views

def state_counts_after(spark: SparkSession, folder: str, after_year: int = 1900) -> DataFrame:
    """Rows per unit state with an award year after ``after_year``, in SQL."""
    view = register_view(award_winners(spark, folder), view_name("awards"))
    return spark.sql(
        f"SELECT DISTINCT unit_state, count(*) AS FREQ FROM {view} "
        f"WHERE year_of_award > {int(after_year)} GROUP BY unit_state"
    )


def modern_view_chain(
    spark: SparkSession, folder: str, first_after: int = 1900, then_after: int = 1903
) -> DataFrame:
    """One SQL result fed through a named view into a second query."""
    view = register_view(award_winners(spark, folder), view_name("awards"))
    modern = spark.sql(f"SELECT * FROM {view} WHERE year_of_award > {int(first_after)}")
    modern_view = register_view(modern, view_name("awards_modern"))
    return spark.sql(f"SELECT * FROM {modern_view} WHERE year_of_award > {int(then_after)}")


def religion_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` religion values, in no order: a quick look at the column."""
    view = register_view(award_winners(spark, folder), view_name("awards"))
    return spark.sql(f"SELECT religion FROM {view} LIMIT {int(n)}")


def table_sample(
    spark: SparkSession, folder: str, percent: float = 5.0, seed: int | None = None
) -> DataFrame:
    """A ``percent`` sample of unit ids and birthplaces, in SQL."""
    view = register_view(award_winners(spark, folder), view_name("awards"))
    return table_sample_sql(spark, view, ["unit_id", "birthplace"], percent, seed)


def religion_self_join(spark: SparkSession, folder: str, religion: str = "Buddhist") -> DataFrame:
    """Pairs of rows sharing a unit id whose right-hand row has ``religion``.

    An id with r rows of which s match gives r*s rows.  The matching side is
    first reduced to one row per id with its match count, so the join is
    many-to-one (skewed ids are split by adaptive execution and a small
    matching side is broadcast once its measured size allows); the copies
    are then generated per row without building pairs.
    """
    df = award_winners(spark, folder)
    matches = (
        df.filter((F.col("religion") == religion) & F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    pairs = df.select("unit_id", "birthplace").join(matches, "unit_id")
    return repeat_rows(pairs, "_matches").select(
        "unit_id", "birthplace", F.lit(religion).alias("religion")
    )


# ---------------------------------------------------------------- unit-level consistency

# Answer fields that carry a gold answer, each with its confidence column.
GOLD_FIELDS = (
    "birthplace",
    "date_of_birth",
    "race_ethnicity",
    "religion",
    "sexual_orientation",
    "year_of_award",
)


def unit_ages(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Every row with its unit's resolved birth year and the age that follows.

    A unit re-judged over time can carry different birth dates on its rows.
    Each unit gets one birth year: that of its latest-judged row with a
    readable date (rows without a judgment time rank last, ties go to the
    larger year).  The per-unit table has one row per id, so the left join
    back keeps exactly the input rows; rows without an id or without any
    readable date get a null ``unit_BYR``.
    """
    df = with_birth_year(award_winners(spark, folder), century)
    ts = F.col("last_judgment_at")
    latest = F.struct(ts.isNotNull().alias("dated"), ts.alias("at"), F.col("BYR").alias("year"))
    units = (
        df.filter(F.col("unit_id").isNotNull() & F.col("BYR").isNotNull())
        .groupBy("unit_id")
        .agg(F.max(latest).getField("year").alias("unit_BYR"))
    )
    return df.join(units, "unit_id", "left").select(
        "unit_id",
        "date_of_birth",
        "BYR",
        "unit_BYR",
        "year_of_award",
        age_at(F.col("year_of_award"), F.col("unit_BYR")).alias("unit_age"),
    )


def gold_agreement(
    spark: SparkSession, folder: str, fields: Sequence[str] = GOLD_FIELDS
) -> DataFrame:
    """How often the crowd answer matches a known gold answer, per field.

    Over rows whose ``<field>_gold`` is present: ``golden_rows``;
    ``agreeing``, rows whose answer, trimmed, equals one of the gold answers
    (a gold value may hold several, one per line), trimmed; their share
    ``agreement``; and the mean ``<field>_confidence`` of agreeing and of
    other golden rows, which shows whether confidence tracks correctness.
    All fields are measured in one pass.
    """
    df = award_winners(spark, folder)
    aggs, rows = [], []
    for i, field in enumerate(fields):
        gold = col_of(f"{field}_gold")
        answer = F.trim(col_of(field).cast("string"))
        answers = F.split(gold.cast("string"), "\n", -1)
        agrees = F.coalesce(F.exists(answers, lambda g: F.trim(g) == answer), F.lit(False))
        has_gold = gold.isNotNull()
        confidence = col_of(f"{field}_confidence")
        aggs += [
            F.count_if(has_gold).alias(f"gold_{i}"),
            F.count_if(has_gold & agrees).alias(f"agree_{i}"),
            F.avg(F.when(has_gold & agrees, confidence)).alias(f"conf_agree_{i}"),
            F.avg(F.when(has_gold & ~agrees, confidence)).alias(f"conf_other_{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"gold_{i}").alias("golden_rows"),
                F.col(f"agree_{i}").alias("agreeing"),
                F.try_divide(F.col(f"agree_{i}"), F.col(f"gold_{i}")).alias("agreement"),
                F.col(f"conf_agree_{i}").alias("mean_confidence_agreeing"),
                F.col(f"conf_other_{i}").alias("mean_confidence_other"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _current(df: DataFrame) -> DataFrame:
    """One row per unit: latest judged, then most judgments, then first by all columns."""
    age = F.expr("timestamp_ntz'1970-01-01 00:00:00' - last_judgment_at")
    return first_row_per_key(df, "unit_id", [age, -F.col("trusted_judgments").cast("bigint")])


def current_units(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each unit id, so that repeated and re-judged units count once."""
    return _current(award_winners(spark, folder))


def trend_by_decade(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Winners, their share of the decade and mean age per award decade and race group.

    Each unit counts once, by its current row; race groups ignore case and
    outer spaces.
    """
    units = with_birth_year(_current(award_winners(spark, folder)), century)
    year = F.col("year_of_award")
    groups = units.groupBy(
        (year - F.pmod(year, F.lit(10))).alias("decade"),
        F.lower(F.trim("race_ethnicity")).alias("race"),
    ).agg(F.count(F.lit(1)).alias("winners"), F.avg("Age").alias("mean_age"))
    in_decade = F.sum("winners").over(Window.partitionBy("decade"))
    return groups.select("decade", "race", "winners", (F.col("winners") / in_decade).alias("share"), "mean_age")


def answer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The judged answers of each award unit with the period in which they held.

    Rows without a judgment time are left out.  Use ``valid_from <= t`` and
    ``valid_to > t`` or null for the answers that held at a time ``t``.
    """
    return periods(award_winners(spark, folder), "unit_id", "last_judgment_at", GOLD_FIELDS, "trusted_judgments")


def similar_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of winners' names that differ only in case, white space or one slip."""
    pairs = similar_values(award_winners(spark, folder), "person")
    return pairs.select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), "slips", "rows_a", "rows_b")


def identifying_columns(spark: SparkSession, folder: str, most: int = 3) -> DataFrame:
    """The smallest sets of up to ``most`` columns that identify a distinct award row.

    The unit id alone repeats, so a join or an update needs one of these sets instead.
    """
    return dependencies.identifying_columns(award_winners(spark, folder), most)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each award column settles each other one, with the number of exceptions.

    Where a column nearly settles another, such as a person's page the birthplace, the
    exceptions are answers that contradict each other.
    """
    return dependencies.column_dependencies(award_winners(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every number and text column, with moments or first and last text."""
    return summary_with_texts(award_winners(spark, folder))


def birth_year_range(spark: SparkSession, folder: str, century: int = CENTURY) -> DataFrame:
    """Rows, rows without a birth year, and the earliest and latest birth year, in SQL."""
    view = register_view(birth_year_repair_in_sql(spark, folder, century), view_name("birth_years"))
    return spark.sql(
        "SELECT count(*) AS `rows`, count(*) - count(BYR) AS missing, "
        f"min(BYR) AS min_BYR, max(BYR) AS max_BYR FROM {view}"
    )


# ---------------------------------------------------------------- DuckDB SQL of the results

_DUCK_PARSED = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
         THEN try_strptime(trim(date_of_birth, ' '), '%d-%b-%Y') END AS d4,
    CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
         THEN try_strptime(regexp_replace(trim(date_of_birth, ' '), '-([0-9]{2})$', '-20\1'),
                           '%d-%b-%Y') END AS d2
  FROM award_winners
),
byr AS (
  SELECT *, CAST(coalesce(year(d4), year(d2) - 100) AS INTEGER) AS BYR,
         CAST(year_of_award - coalesce(year(d4), year(d2) - 100) AS INTEGER) AS Age
  FROM parsed
)
"""

BIRTH_YEAR_REPAIR_SQL = _DUCK_PARSED + "SELECT unit_id, date_of_birth, BYR FROM byr"

AGE_BY_RACE_SQL = _DUCK_PARSED + """
SELECT race_ethnicity AS race, count(*) AS n, count(Age) AS n_dated, avg(Age) AS mean_age,
       min(Age) AS min_age, max(Age) AS max_age
FROM byr GROUP BY race_ethnicity
"""

AGE_BY_AWARD_SQL = _DUCK_PARSED + """
SELECT award, count(*) AS n, count(Age) AS n_dated,
       count(*) FILTER (WHERE d4 IS NULL AND d2 IS NOT NULL) AS repaired,
       avg(Age) AS mean_age, min(Age) AS min_age, max(Age) AS max_age
FROM byr GROUP BY award
"""

AGE_RANGE_SQL = _DUCK_PARSED + "SELECT min(Age) AS min_age, max(Age) AS max_age FROM byr"

AGE_OVER_100_SQL = _DUCK_PARSED + """
SELECT unit_id, date_of_birth, BYR, year_of_award, Age FROM byr WHERE Age > 100
"""

BIRTH_PERIOD_SQL = _DUCK_PARSED + """
SELECT CASE WHEN BYR > 1900 THEN '1900+' ELSE '<1900' END AS PRD,
       count(DISTINCT unit_id) AS _FREQ_
FROM byr GROUP BY 1
"""

DATE_PARSE_AUDIT_SQL = _DUCK_PARSED + """
SELECT outcome, count(*) AS rows, count(DISTINCT date_of_birth) AS distinct_texts FROM (
  SELECT date_of_birth,
         CASE WHEN date_of_birth IS NULL THEN 'missing'
              WHEN d4 IS NOT NULL THEN 'four_digit'
              WHEN d2 IS NOT NULL THEN 'two_digit'
              ELSE 'unparsed' END AS outcome
  FROM parsed) GROUP BY outcome
"""

UNPARSED_DATE_TEXTS_SQL = _DUCK_PARSED + """
SELECT date_of_birth, count(*) AS rows FROM parsed
WHERE date_of_birth IS NOT NULL AND d4 IS NULL AND d2 IS NULL GROUP BY date_of_birth
"""

BIRTHS_BY_YEAR_SQL = _DUCK_PARSED + """
SELECT CAST(year(d4) AS INTEGER) AS birth_year, count(*) AS count FROM parsed
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 5
"""

RECENCY_FLAG_SQL = _DUCK_PARSED + """
SELECT CASE WHEN year(d4) > 1884 THEN 1 ELSE 0 END AS recency, count(*) AS count
FROM parsed GROUP BY 1
"""

_DUCK_PLACES = """
WITH split AS (SELECT *, string_split(birthplace, ',') AS parts FROM award_winners),
places AS (
  SELECT * EXCLUDE (parts), trim(parts[1], ' ') AS city,
         trim(CASE WHEN len(parts) >= 2 THEN parts[2] END, ' ') AS raw_st
  FROM split
)
"""

PLACE_CLEANUP_SQL = _DUCK_PLACES + """
SELECT unit_id, birthplace, city, ST, upper(ST) AS STE FROM (
  SELECT *, CASE WHEN birthplace = 'New York City' THEN 'NY' ELSE raw_st END AS ST FROM places)
"""

PLACES_WITHOUT_REGION_SQL = _DUCK_PLACES + """
SELECT DISTINCT birthplace, city FROM places WHERE raw_st IS NULL
"""

TOP_BIRTH_REGIONS_SQL = _DUCK_PLACES + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, ST ASC NULLS FIRST) AS INTEGER) AS rank,
       ST, count FROM (
  SELECT raw_st AS ST, count(*) AS count FROM places GROUP BY raw_st)
ORDER BY rank LIMIT 10
"""

CLEANED_CSV_ROUNDTRIP_SQL = _DUCK_PARSED + """,
split AS (SELECT *, string_split(birthplace, ',') AS parts FROM byr),
places AS (
  SELECT * EXCLUDE (d4, d2, parts), trim(parts[1], ' ') AS city,
         CASE WHEN birthplace = 'New York City' THEN 'NY'
              ELSE trim(CASE WHEN len(parts) >= 2 THEN parts[2] END, ' ') END AS ST
  FROM split
)
SELECT *, upper(ST) AS STE FROM places
"""

RAW_CSV_EXPORT_SQL = "SELECT * FROM award_winners"

MODERN_TABLE_SQL = "SELECT * FROM award_winners WHERE year_of_award > 1900"

MODERN_VIEW_CHAIN_SQL = "SELECT * FROM award_winners WHERE year_of_award > 1903"

QUALITY_REPORT_SQL = """
WITH raw AS (SELECT count(*) AS rows_raw,
                    count(DISTINCT unit_id) + max(CASE WHEN unit_id IS NULL THEN 1 ELSE 0 END)
                      AS distinct_id_values_raw
             FROM award_winners),
d AS (SELECT DISTINCT * FROM award_winners),
after AS (SELECT count(*) AS rows, count(unit_id) AS present_ids,
                 count(DISTINCT unit_id) AS distinct_ids,
                 1 - count(trusted_judgments) / nullif(count(*), 0) AS null_fraction_trusted_judgments,
                 1 - count(last_judgment_at) / nullif(count(*), 0) AS null_fraction_last_judgment_at,
                 1 - count(birthplace) / nullif(count(*), 0) AS null_fraction_birthplace
          FROM d),
rest AS (SELECT count(*) AS records_ignoring_id FROM (SELECT DISTINCT * EXCLUDE (unit_id) FROM d))
SELECT rows_raw, CAST(distinct_id_values_raw AS BIGINT) AS distinct_id_values_raw, rows,
       present_ids, distinct_ids, records_ignoring_id, null_fraction_trusted_judgments,
       null_fraction_last_judgment_at, null_fraction_birthplace
FROM raw, after, rest
"""

DUPLICATE_IDS_SQL = """
SELECT unit_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions FROM (
  SELECT *, count(*) AS copies FROM award_winners GROUP BY ALL)
WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING sum(copies) >= 2
"""

DESCRIBE_COLUMNS_SQL = """
SELECT 'year_of_award' AS column_name, count(year_of_award) AS count,
       avg(year_of_award) AS mean, stddev_samp(year_of_award) AS stddev,
       CAST(min(year_of_award) AS DOUBLE) AS min, CAST(max(year_of_award) AS DOUBLE) AS max
FROM award_winners
UNION ALL
SELECT 'unit_id', count(unit_id), avg(unit_id), stddev_samp(unit_id),
       CAST(min(unit_id) AS DOUBLE), CAST(max(unit_id) AS DOUBLE)
FROM award_winners
"""

COLUMNS_BY_POSITION_SQL = """
SELECT golden, unit_state, trusted_judgments, last_judgment_at, birthplace, birthplace_confidence
FROM award_winners
"""

UNITS_WITHOUT_GOLD_SQL = "SELECT * FROM award_winners WHERE race_ethnicity_gold IS NULL"

RACE_WITH_GOLD_FALLBACK_SQL = """
SELECT unit_id, race_ethnicity, race_ethnicity_gold,
       coalesce(race_ethnicity_gold, race_ethnicity) AS race_final
FROM award_winners
"""

UNIT_STATES_SQL = "SELECT unit_state, count(*) AS count FROM award_winners GROUP BY unit_state"

ORIENTATION_FREQUENCY_SQL = """
SELECT sexual_orientation, count(*) AS count FROM award_winners GROUP BY sexual_orientation
ORDER BY count DESC, sexual_orientation ASC NULLS FIRST
"""

RELIGION_FREQUENCY_SQL = """
SELECT religion, count, count(*) OVER () AS distinct_religions FROM (
  SELECT religion, count(*) AS count FROM award_winners GROUP BY religion)
ORDER BY count DESC, religion ASC NULLS FIRST
"""

_DUCK_GRID = """
WITH lab AS (
  SELECT coalesce(CAST({row} AS VARCHAR), 'null') AS r,
         coalesce(CAST({col} AS VARCHAR), 'null') AS c FROM award_winners),
rows_ AS (SELECT DISTINCT r FROM lab),
cols_ AS (SELECT DISTINCT c FROM lab),
cells AS (SELECT r, c, count(*) AS n FROM lab GROUP BY r, c)
SELECT rows_.r AS {row}, cols_.c AS {col}, coalesce(cells.n, 0) AS n
FROM rows_ CROSS JOIN cols_ LEFT JOIN cells ON cells.r = rows_.r AND cells.c = cols_.c
"""

RELIGION_ORIENTATION_CROSSTAB_SQL = _DUCK_GRID.format(row="religion", col="sexual_orientation")

RELIGION_RACE_CROSSTAB_SQL = _DUCK_GRID.format(row="religion", col="race_ethnicity")

RACE_CONFIDENCE_AGE_SQL = _DUCK_PARSED + """
SELECT race_ethnicity, avg(race_ethnicity_confidence) AS mean_confidence, avg(Age) AS mean_age
FROM byr GROUP BY race_ethnicity
"""

STATE_RELIGION_CONFIDENCE_SQL = """
SELECT unit_state, avg(religion_confidence) AS mean_religion_confidence
FROM award_winners GROUP BY unit_state
"""

STATE_COUNTS_AFTER_1900_SQL = """
SELECT unit_state, count(*) AS FREQ FROM award_winners WHERE year_of_award > 1900
GROUP BY unit_state
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS nulls FROM award_winners"
    for f in AWARD_WINNERS.fields
)

SCHEMA_REPORT_SQL = """
SELECT CAST(column_index - 1 AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       true AS nullable, CAST(count(*) OVER () AS INTEGER) AS width
FROM duckdb_columns() WHERE table_name = 'award_winners'
"""

BUDDHIST_SELF_JOIN_SQL = """
SELECT a.unit_id, a.birthplace, b.religion FROM award_winners a, award_winners b
WHERE a.unit_id = b.unit_id AND b.religion = 'Buddhist'
"""

UNIT_AGES_SQL = _DUCK_PARSED + """,
ranked AS (
  SELECT unit_id, BYR,
         row_number() OVER (PARTITION BY unit_id
                            ORDER BY last_judgment_at DESC NULLS LAST, BYR DESC) AS rn
  FROM byr WHERE unit_id IS NOT NULL AND BYR IS NOT NULL
),
units AS (SELECT unit_id, BYR AS unit_BYR FROM ranked WHERE rn = 1)
SELECT b.unit_id, b.date_of_birth, b.BYR, u.unit_BYR, b.year_of_award,
       CAST(b.year_of_award - u.unit_BYR AS INTEGER) AS unit_age
FROM byr b LEFT JOIN units u ON b.unit_id = u.unit_id
"""

_DUCK_CURRENT = """QUALIFY row_number() OVER (
  PARTITION BY unit_id ORDER BY last_judgment_at DESC NULLS LAST, trusted_judgments DESC NULLS LAST, {}) = 1
""".format(", ".join(f"{f.name} ASC NULLS LAST" for f in AWARD_WINNERS.fields))

CURRENT_UNITS_SQL = "SELECT * FROM award_winners " + _DUCK_CURRENT

TREND_BY_DECADE_SQL = _DUCK_PARSED + f""",
units AS (SELECT * FROM byr {_DUCK_CURRENT}),
grouped AS (
  SELECT CAST(floor(year_of_award / 10) * 10 AS INTEGER) AS decade,
         lower(trim(race_ethnicity, ' ')) AS race, count(*) AS winners, avg(Age) AS mean_age
  FROM units GROUP BY ALL)
SELECT decade, race, winners, winners / sum(winners) OVER (PARTITION BY decade) AS share, mean_age
FROM grouped
"""

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count({f.name}) AS count, "
    + (
        f"NULL AS mean, NULL AS stddev, NULL AS min, NULL AS max, "
        f"min({f.name}) AS min_text, max({f.name}) AS max_text"
        if isinstance(f.dataType, T.StringType)
        else f"avg({f.name}) AS mean, stddev_samp({f.name}) AS stddev, CAST(min({f.name}) AS DOUBLE) AS min, "
        f"CAST(max({f.name}) AS DOUBLE) AS max, NULL AS min_text, NULL AS max_text"
    )
    + " FROM award_winners"
    for f in AWARD_WINNERS.fields
    if isinstance(f.dataType, (T.StringType, T.NumericType))
)

BIRTH_YEAR_RANGE_SQL = _DUCK_PARSED + """
SELECT count(*) AS rows, count(*) - count(BYR) AS missing, min(BYR) AS min_BYR, max(BYR) AS max_BYR FROM byr
"""

GOLD_AGREEMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS golden_rows,
       count(*) FILTER (WHERE agrees) AS agreeing,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE agrees) / count(*) END AS agreement,
       avg({f}_confidence) FILTER (WHERE agrees) AS mean_confidence_agreeing,
       avg({f}_confidence) FILTER (WHERE NOT agrees) AS mean_confidence_other
FROM (SELECT *, len(list_filter(string_split(CAST({f}_gold AS VARCHAR), chr(10)),
                                lambda g: trim(g, ' ') = trim(CAST({f} AS VARCHAR), ' '))) > 0 AS agrees
      FROM award_winners WHERE {f}_gold IS NOT NULL)"""
    for f in GOLD_FIELDS
)

VALIDATED_LOAD_SQL = _DUCK_PARSED + """
SELECT DISTINCT {columns}, BYR, Age,
       CASE WHEN BYR IS NULL THEN 'no birth year' WHEN year_of_award IS NULL THEN 'no award year'
            WHEN Age < 0 THEN 'born after award' WHEN Age > 100 THEN 'age over 100' END AS reason
FROM byr
""".format(columns=", ".join(AWARD_WINNERS.names))

ANSWER_HISTORY_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id, last_judgment_at
                               ORDER BY trusted_judgments DESC NULLS LAST, {in_order}) AS place
  FROM award_winners WHERE last_judgment_at IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w = 1 OR {changed} AS new_period FROM placed WHERE place = 1
  WINDOW w AS (PARTITION BY unit_id ORDER BY last_judgment_at))
SELECT unit_id, CAST(row_number() OVER w AS INTEGER) AS version, last_judgment_at AS valid_from,
       lead(last_judgment_at) OVER w AS valid_to, {columns}
FROM compared WHERE new_period WINDOW w AS (PARTITION BY unit_id ORDER BY last_judgment_at)
""".format(
    columns=", ".join(GOLD_FIELDS),
    in_order=", ".join(f"{c} NULLS LAST" for c in GOLD_FIELDS),
    changed=" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in GOLD_FIELDS),
)

COLUMN_DEPENDENCIES_SQL = """
WITH d AS MATERIALIZED (SELECT row_number() OVER () AS row, * FROM (SELECT DISTINCT * FROM award_winners)),
cells AS ({cells}),
met AS (
  SELECT a.c AS determinant, b.c AS dependent, a.v, count(*) AS n, min(b.v) <> max(b.v) AS differs
  FROM cells a JOIN cells b ON a.row = b.row AND a.c <> b.c GROUP BY a.c, b.c, a.v)
SELECT determinant, dependent, count(*) AS repeated_values, count(*) FILTER (WHERE differs) AS exceptions,
       1 - exceptions / repeated_values AS holds
FROM met WHERE n > 1 GROUP BY determinant, dependent
""".format(
    cells=" UNION ALL ".join(
        f"SELECT row, '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM d WHERE {c} IS NOT NULL" for c in AWARD_WINNERS.names
    )
)

SIMILAR_PERSONS_SQL = r"""
WITH names AS (
  SELECT person, count(*) AS n, trim(regexp_replace(lower(person), '[ \t\r\n]+', ' ', 'g')) AS form
  FROM award_winners WHERE person IS NOT NULL GROUP BY person),
pairs AS (
  SELECT a.person AS person_a, b.person AS person_b, damerau_levenshtein(a.form, b.form) AS slips, a.n AS rows_a, b.n AS rows_b
  FROM names a JOIN names b ON a.person < b.person AND abs(length(a.form) - length(b.form)) <= 1)
SELECT person_a, person_b, CAST(slips AS INTEGER) AS slips, rows_a, rows_b FROM pairs WHERE slips <= 1
"""
