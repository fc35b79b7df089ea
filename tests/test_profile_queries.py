"""Profiling, feature and text-validation queries against reference SQL run in DuckDB."""

import pytest

from sql_comparison import compare_with_sql
from shipshape.plans import fares, modelling, profiling, validity
from shipshape.plans import reference_sql_profiles as ref

CASES = [
    (profiling.table_profile, ref.TABLE_PROFILE),
    (profiling.describe_numeric, ref.DESCRIBE_NUMERIC),
    (profiling.describe_after_clipping, ref.DESCRIBE_AFTER_CLIPPING),
    (profiling.quantiles, ref.QUANTILES),
    (profiling.missing_percent, ref.MISSING_PERCENT),
    (profiling.complete_case_rate, ref.COMPLETE_CASE_RATE),
    (profiling.has_missing, ref.HAS_MISSING),
    (profiling.value_counts, ref.VALUE_COUNTS),
    (profiling.impossible_values, ref.IMPOSSIBLE_VALUES),
    (profiling.family_features, ref.FAMILY_FEATURES),
    (profiling.extract_title, ref.EXTRACT_TITLE),
    (profiling.survival_by_title, ref.SURVIVAL_BY_TITLE),
    (profiling.survival_by_family_size, ref.SURVIVAL_BY_FAMILY_SIZE),
    (profiling.duplicate_count, ref.DUPLICATE_COUNT),
    (profiling.histogram, ref.HISTOGRAM),
    (profiling.age_histogram_by_class, ref.AGE_HISTOGRAM_BY_CLASS),
    (profiling.kde, ref.KDE),
    (profiling.box_stats, ref.BOX_STATS),
    (profiling.correlations, ref.CORRELATIONS),
    (profiling.impute_group_median, ref.IMPUTE_GROUP_MEDIAN),
    (profiling.age_missing_by_class, ref.AGE_MISSING_BY_CLASS),
    (fares.log_fare_by_class, fares.LOG_FARE_BY_CLASS_SQL),
    (validity.null_impossible_values, validity.NULL_IMPOSSIBLE_VALUES_SQL),
    (modelling.stratified_split_query, ref.STRATIFIED_SPLIT),
    (modelling.one_hot_encode, ref.ONE_HOT_ENCODE),
    (modelling.design_matrix, ref.DESIGN_MATRIX),
    (modelling.design_matrix_train_only, ref.DESIGN_MATRIX_TRAIN_ONLY),
    (modelling.load_model_input, ref.LOAD_MODEL_INPUT),
    (modelling.csv_parse_quality, ref.CSV_PARSE_QUALITY),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    compare_with_sql(query(spark, sf001), sf001, sql)


ODD = CASES[:14]


@pytest.mark.parametrize("query,sql", ODD, ids=[q.__name__ for q, _ in ODD])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    compare_with_sql(query(spark, odd), odd, sql)
