"""Every job whose result SQL can state matches its DuckDB query."""

import pytest

from tidemark.plans import awards, fraud, housing
from tidemark.streaming import jobs as streams

from .compare import assert_same

CASES = [
    (awards.age_by_race, awards.AGE_BY_RACE_SQL),
    (awards.birth_year_repair, awards.BIRTH_YEAR_REPAIR_SQL),
    (awards.birth_year_repair_in_sql, awards.BIRTH_YEAR_REPAIR_SQL),
    (awards.place_cleanup, awards.PLACE_CLEANUP_SQL),
    (awards.cleaned_csv_roundtrip, awards.CLEANED_CSV_ROUNDTRIP_SQL),
    (awards.quality_report, awards.QUALITY_REPORT_SQL),
    (awards.date_parse_audit, awards.DATE_PARSE_AUDIT_SQL),
    (awards.birth_period, awards.BIRTH_PERIOD_SQL),
    (awards.age_range, awards.AGE_RANGE_SQL),
    (awards.age_over, awards.AGE_OVER_100_SQL),
    (awards.births_by_year, awards.BIRTHS_BY_YEAR_SQL),
    (awards.units_without_gold, awards.UNITS_WITHOUT_GOLD_SQL),
    (awards.race_with_gold_fallback, awards.RACE_WITH_GOLD_FALLBACK_SQL),
    (awards.columns_by_position, awards.COLUMNS_BY_POSITION_SQL),
    (awards.schema, awards.SCHEMA_REPORT_SQL),
    (awards.describe_columns, awards.DESCRIBE_COLUMNS_SQL),
    (awards.unit_states, awards.UNIT_STATES_SQL),
    (awards.duplicate_ids, awards.DUPLICATE_IDS_SQL),
    (awards.null_counts, awards.NULL_COUNTS_SQL),
    (awards.orientation_frequency, awards.ORIENTATION_FREQUENCY_SQL),
    (awards.religion_frequency, awards.RELIGION_FREQUENCY_SQL),
    (awards.religion_orientation_crosstab, awards.RELIGION_ORIENTATION_CROSSTAB_SQL),
    (awards.religion_race_crosstab, awards.RELIGION_RACE_CROSSTAB_SQL),
    (awards.race_confidence_age, awards.RACE_CONFIDENCE_AGE_SQL),
    (awards.state_counts_after, awards.STATE_COUNTS_AFTER_1900_SQL),
    (awards.unparsed_date_texts, awards.UNPARSED_DATE_TEXTS_SQL),
    (awards.top_birth_regions, awards.TOP_BIRTH_REGIONS_SQL),
    (awards.places_without_region, awards.PLACES_WITHOUT_REGION_SQL),
    (awards.state_religion_confidence, awards.STATE_RELIGION_CONFIDENCE_SQL),
    (awards.modern_view_chain, awards.MODERN_VIEW_CHAIN_SQL),
    (awards.modern_table, awards.MODERN_TABLE_SQL),
    (awards.raw_csv_export, awards.RAW_CSV_EXPORT_SQL),
    (awards.religion_self_join, awards.BUDDHIST_SELF_JOIN_SQL),
    (awards.recency_flag, awards.RECENCY_FLAG_SQL),
    (awards.age_by_award, awards.AGE_BY_AWARD_SQL),
    (awards.unit_ages, awards.UNIT_AGES_SQL),
    (awards.gold_agreement, awards.GOLD_AGREEMENT_SQL),
    (awards.current_units, awards.CURRENT_UNITS_SQL),
    (awards.trend_by_decade, awards.TREND_BY_DECADE_SQL),
    (awards.column_summary, awards.COLUMN_SUMMARY_SQL),
    (awards.birth_year_range, awards.BIRTH_YEAR_RANGE_SQL),
    (awards.validated_load, awards.VALIDATED_LOAD_SQL),
    (awards.answer_history, awards.ANSWER_HISTORY_SQL),
    (awards.similar_persons, awards.SIMILAR_PERSONS_SQL),
    (awards.column_dependencies, awards.COLUMN_DEPENDENCIES_SQL),
    (fraud.rate_subtotals, fraud.RATE_SUBTOTALS_SQL),
    (fraud.account_conflicts, fraud.ACCOUNT_CONFLICTS_SQL),
    (fraud.state_outliers, fraud.STATE_OUTLIERS_SQL),
    (housing.nearby_values, housing.NEARBY_VALUES_SQL),
    (fraud.rate_by_decile, fraud.RATE_BY_DECILE_SQL),
    (housing.value_by_band_and_age, housing.VALUE_BY_BAND_AND_AGE_SQL),
    (housing.correlations, housing.CORRELATIONS_SQL),
    (streams.run_daily_unit_counts, streams.DAILY_UNIT_COUNTS_SQL),
    (streams.run_state_profile, streams.STATE_PROFILE_SQL),
    (fraud.quality_report, fraud.QUALITY_REPORT_SQL),
    (fraud.state_relayout, fraud.STATE_RELAYOUT_SQL),
    (fraud.risk_profile, fraud.RISK_PROFILE_SQL),
    (fraud.state_scorecard, fraud.STATE_SCORECARD_SQL),
    (fraud.high_balance_states, fraud.HIGH_BALANCE_STATES_SQL),
    (fraud.min_balance_upper_states, fraud.MIN_BALANCE_UPPER_STATES_SQL),
    (fraud.gender_risk_crosstab, fraud.GENDER_RISK_CROSSTAB_SQL),
    (fraud.gender_risk_crosstab_subset, fraud.GENDER_RISK_CROSSTAB_SUBSET_SQL),
    (fraud.key_audit, fraud.KEY_AUDIT_SQL),
    (fraud.dedup, fraud.DEDUP_SQL),
    (fraud.null_fractions, fraud.NULL_FRACTIONS_SQL),
    (fraud.gender_counts, fraud.GENDER_COUNTS_SQL),
    (fraud.describe_measures, fraud.DESCRIBE_MEASURES_SQL),
    (fraud.moment_panel, fraud.MOMENT_PANEL_SQL),
    (fraud.per_column_aggregates, fraud.PER_COLUMN_AGGREGATES_SQL),
    (fraud.distinct_codes, fraud.DISTINCT_CODES_SQL),
    (fraud.risk_frequency_sql, fraud.RISK_FREQUENCY_SQL),
    (fraud.gender_as_text, fraud.GENDER_AS_TEXT_SQL),
    (fraud.sample_keyed, fraud.SAMPLE_KEYED_SQL),
    (fraud.first_account_per_state, fraud.FIRST_ACCOUNT_PER_STATE_SQL),
    (fraud.state_context, fraud.STATE_CONTEXT_SQL),
    (fraud.state_partitioned_table, fraud.STATE_PARTITIONED_TABLE_SQL),
    (housing.income_band_export, housing.INCOME_BAND_EXPORT_SQL),
    (housing.income_flag, housing.INCOME_FLAG_SQL),
    (housing.small_households, housing.SMALL_HOUSEHOLDS_SQL),
    (housing.population_match, housing.POPULATION_MATCH_SQL),
    (housing.income_between, housing.INCOME_BETWEEN_SQL),
    (housing.rooms_shifted, housing.ROOMS_SHIFTED_SQL),
    (housing.blocks_per_longitude, housing.BLOCKS_PER_LONGITUDE_SQL),
    (housing.income_per_longitude, housing.INCOME_PER_LONGITUDE_SQL),
    (housing.top_rooms, housing.TOP_ROOMS_SQL),
    (housing.income_value_ratio, housing.INCOME_VALUE_RATIO_SQL),
    (housing.describe, housing.DESCRIBE_SQL),
    (housing.summary_slice, housing.SUMMARY_SLICE_SQL),
    (housing.nan_counts, housing.NAN_COUNTS_SQL),
    (housing.null_counts, housing.NULL_COUNTS_SQL),
    (housing.schema, housing.SCHEMA_REPORT_SQL),
    (housing.sorted_by_bedrooms, housing.SORTED_BY_BEDROOMS_SQL),
    (housing.column_roundtrip, housing.COLUMN_ROUNDTRIP_SQL),
    (housing.band_profile, housing.BAND_PROFILE_SQL),
]

ORDERED = {awards.orientation_frequency, awards.religion_frequency, awards.top_birth_regions,
           fraud.risk_profile, fraud.gender_risk_crosstab, housing.income_band_export,
           housing.top_rooms}


def _id(case):
    fn, _ = case
    return f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}"


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_matches_sql_on_dirty_tables(spark, odd, case):
    fn, sql = case
    assert_same(fn(spark, odd), odd, sql, ordered=fn in ORDERED)


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_matches_sql_on_small_tables(spark, small, case):
    fn, sql = case
    assert_same(fn(spark, small), small, sql, ordered=fn in ORDERED)
