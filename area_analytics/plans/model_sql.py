"""Reference SQL for the model inputs (DuckDB dialect, tables under their own names)."""

from area_analytics.plans.analysis_sql import WITH_ANALYSIS

ZIP_MODEL_FEATURES_SQL = f"""{WITH_ANALYSIS}
SELECT zip, zip_grade AS label, [CAST(row_count AS DOUBLE), average_score] AS features FROM zip_analysis"""

ZIP_TRAIN_TEST_SPLIT_SQL = f"""{WITH_ANALYSIS}
SELECT zip, substr(md5('42:' || CAST(zip AS VARCHAR)), 1, 4) < 'b333' AS is_train FROM zip_analysis"""
