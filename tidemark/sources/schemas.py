"""Declared schemas of the three raw tables.

Reading with a declared schema skips the inference pass over the data and
pins every column's type, so a table read from Parquet, from a folder of CSV
parts or from a stream always has the same shape.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_TEXT = T.StringType()

CARD_ACCOUNTS = _fields(
    ("custID", _LONG),
    ("gender", _INT),
    ("state", _INT),
    ("cardholder", _INT),
    ("balance", _INT),
    ("numTrans", _INT),
    ("numIntlTrans", _INT),
    ("creditLine", _INT),
    ("fraudRisk", _INT),
)

HOUSING_BLOCKS = _fields(
    ("longitude", _DOUBLE),
    ("latitude", _DOUBLE),
    ("housing_median_age", _DOUBLE),
    ("total_rooms", _DOUBLE),
    ("total_bedrooms", _DOUBLE),
    ("population", _DOUBLE),
    ("households", _DOUBLE),
    ("median_income", _DOUBLE),
    ("median_house_value", _DOUBLE),
)

AWARD_WINNERS = _fields(
    ("unit_id", _LONG),
    ("golden", T.BooleanType()),
    ("unit_state", _TEXT),
    ("trusted_judgments", _INT),
    ("last_judgment_at", T.TimestampNTZType()),
    ("birthplace", _TEXT),
    ("birthplace_confidence", _DOUBLE),
    ("date_of_birth", _TEXT),
    ("date_of_birth_confidence", _DOUBLE),
    ("race_ethnicity", _TEXT),
    ("race_ethnicity_confidence", _DOUBLE),
    ("religion", _TEXT),
    ("religion_confidence", _DOUBLE),
    ("sexual_orientation", _TEXT),
    ("sexual_orientation_confidence", _DOUBLE),
    ("year_of_award", _INT),
    ("year_of_award_confidence", _DOUBLE),
    ("award", _TEXT),
    ("biourl", _TEXT),
    ("birthplace_gold", _TEXT),
    ("date_of_birth_gold", _TEXT),
    ("movie", _TEXT),
    ("person", _TEXT),
    ("race_ethnicity_gold", _TEXT),
    ("religion_gold", _TEXT),
    ("sexual_orientation_gold", _TEXT),
    ("year_of_award_gold", _INT),
)

SCHEMAS = {
    "card_accounts": CARD_ACCOUNTS,
    "housing_blocks": HOUSING_BLOCKS,
    "award_winners": AWARD_WINNERS,
}
