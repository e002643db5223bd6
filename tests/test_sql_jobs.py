"""Each job with a SQL statement of its result matches DuckDB on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from riskloom.plans import cleaning_jobs as cj
from riskloom.plans import encoding_jobs as nj
from riskloom.plans import evaluation_jobs as ej
from riskloom.plans import profiling_jobs as pj
from riskloom.plans import raw_table_jobs as rj
from riskloom.plans import sampling_jobs as sj
from riskloom.plans import feature_jobs as fj
from tests.oracle import assert_same

CASES = [
    (fj.bureau_balance_rollup, fj.BUREAU_BALANCE_ROLLUP_SQL),
    (fj.bureau_features, fj.BUREAU_FEATURES_SQL),
    (fj.previous_application_features, fj.PREVIOUS_APPLICATION_FEATURES_SQL),
    (fj.credit_card_features, fj.CREDIT_CARD_FEATURES_SQL),
    (fj.installment_features, fj.INSTALLMENT_FEATURES_SQL),
    (fj.pos_cash_features, fj.POS_CASH_FEATURES_SQL),
    (fj.synthetic_features, fj.SYNTHETIC_FEATURES_SQL),
    (fj.income_per_year_employed, fj.INCOME_PER_YEAR_EMPLOYED_SQL),
    (fj.dedup_rows, fj.DEDUP_ROWS_SQL),
    (fj.dedup_report, fj.DEDUP_REPORT_SQL),
    (cj.select_features, cj.SELECT_FEATURES_SQL),
    (cj.map_values, cj.MAP_VALUES_SQL),
    (cj.null_sentinels, cj.NULL_SENTINELS_SQL),
    (cj.parse_money, cj.PARSE_MONEY_SQL),
    (cj.coerce_types, cj.COERCE_TYPES_SQL),
    (cj.coerce_flags, cj.COERCE_FLAGS_SQL),
    (cj.impute_constant, cj.IMPUTE_CONSTANT_SQL),
    (cj.impute_mean, cj.IMPUTE_MEAN_SQL),
    (cj.impute_median, cj.IMPUTE_MEDIAN_SQL),
    (cj.impute_mode, cj.IMPUTE_MODE_SQL),
    (cj.drop_missing, cj.DROP_MISSING_SQL),
    (cj.clip_quantiles, cj.CLIP_QUANTILES_SQL),
    (cj.merge_rare_categories, cj.MERGE_RARE_CATEGORIES_SQL),
    (cj.quantile_trim, cj.QUANTILE_TRIM_SQL),
    (cj.column_statistics, cj.COLUMN_STATISTICS_SQL),
    (cj.value_frequencies, cj.VALUE_FREQUENCIES_SQL),
    (cj.top_k, cj.TOP_K_SQL),
    (ej.classification_metrics, ej.CLASSIFICATION_METRICS_SQL),
    (ej.roc_auc, ej.ROC_AUC_SQL),
    (ej.confusion_matrix, ej.CONFUSION_MATRIX_SQL),
    (ej.roc_curve, ej.ROC_CURVE_SQL),
    (ej.pr_curve, ej.PR_CURVE_SQL),
    (ej.cv_summary, ej.CV_SUMMARY_SQL),
    (ej.model_leaderboard, ej.MODEL_LEADERBOARD_SQL),
    (ej.misclassified_rows, ej.MISCLASSIFIED_ROWS_SQL),
    (ej.predict_threshold, ej.PREDICT_THRESHOLD_SQL),
    (pj.describe, pj.DESCRIBE_SQL),
    (pj.missing_profile, pj.MISSING_PROFILE_SQL),
    (pj.correlated_pairs, pj.CORRELATED_PAIRS_SQL),
    (pj.label_correlation, pj.LABEL_CORRELATION_SQL),
    (pj.class_balance, pj.CLASS_BALANCE_SQL),
    (pj.histogram, pj.HISTOGRAM_SQL),
    (nj.standard_scale, nj.STANDARD_SCALE_SQL),
    (nj.one_hot_encode, nj.ONE_HOT_ENCODE_SQL),
    (nj.frequency_encode, nj.FREQUENCY_ENCODE_SQL),
    (nj.target_encode, nj.TARGET_ENCODE_SQL),
    (nj.ordinal_encode, nj.ORDINAL_ENCODE_SQL),
    (nj.quantile_bin, nj.QUANTILE_BIN_SQL),
    (sj.balanced_weights, sj.BALANCED_WEIGHTS_SQL),
    (rj.screen_raw_tables, rj.SCREEN_RAW_TABLES_SQL),
    (rj.reconcile_instalments, rj.RECONCILE_INSTALMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)
