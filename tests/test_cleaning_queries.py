"""The cleaning job's queries against reference SQL run in DuckDB over the same tables."""

import pytest

from sql_comparison import compare_with_sql
from shipshape.plans import cleaning
from shipshape.plans import reference_sql as ref

CASES = [
    (cleaning.clean_rows, ref.CLEAN_ROWS),
    (cleaning.winsorize_iqr, ref.WINSORIZED_ROWS),
    (cleaning.drop_duplicates_query, ref.DEDUPLICATED_ROWS),
    (cleaning.survival_by_class_sex, ref.SURVIVAL_BY_CLASS_SEX),
    (cleaning.survival_by_class_sex_strict, ref.SURVIVAL_BY_CLASS_SEX_STRICT),
    (cleaning.survival_by_age_band, ref.SURVIVAL_BY_AGE_BAND),
    (cleaning.survival_by_band_class_sex, ref.SURVIVAL_BY_BAND_CLASS_SEX),
    (cleaning.age_stats_by_sex_class, ref.AGE_STATS_BY_SEX_CLASS),
    (cleaning.fare_stats_by_sex_class, ref.FARE_STATS_BY_SEX_CLASS),
    (cleaning.repair_fares, ref.REPAIR_FARES),
    (cleaning.iqr_fences_query, ref.IQR_FENCES),
    (cleaning.fix_typos_query, ref.FIX_TYPOS),
    (cleaning.typo_correction_counts, ref.TYPO_CORRECTION_COUNTS),
    (cleaning.impute_median_query, ref.IMPUTE_MEDIAN),
    (cleaning.impute_mode_query, ref.IMPUTE_MODE),
    (cleaning.weather_join, ref.WEATHER_JOIN),
    (cleaning.merged_preview, ref.MERGED_PREVIEW),
    (cleaning.survival_by_weather, ref.SURVIVAL_BY_WEATHER),
    (cleaning.survival_by_ship, ref.SURVIVAL_BY_SHIP),
    (cleaning.survival_by_port, ref.SURVIVAL_BY_PORT),
    (cleaning.unmatched_ships, ref.UNMATCHED_SHIPS),
    (cleaning.weather_lookup_check, ref.WEATHER_LOOKUP_CHECK),
    (cleaning.clean_export, ref.CLEAN_EXPORT),
    (cleaning.clean_export_strict, ref.CLEAN_EXPORT_STRICT),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    compare_with_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    compare_with_sql(query(spark, odd), odd, sql)
