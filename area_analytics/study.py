"""The study's reports, each a function of a Spark session and the folder holding the
input tables (``complaint_lines``, ``inspection_lines``, ``zip_areas`` as Parquet).

Every function reads whole tables and returns a lazy DataFrame, except where the report
itself is a side effect (model fitting, written folders, streaming runs), which is noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from area_analytics.operators import profiling
from area_analytics.operators.regression import least_squares
from area_analytics.plans import analysis, approx, audit, complaints, followups, incidents, ingest, inspections, model
from area_analytics.plans import restaurants, risk, roundtrip, surveillance
from area_analytics.sources import sinks
from area_analytics.sources.tables import COMPLAINT_LINES, INSPECTION_LINES, StudyTables
from area_analytics.streaming import analysis as stream_analysis
from area_analytics.streaming import complaints as stream_complaints
from area_analytics.streaming import inspections as stream_inspections
from area_analytics.streaming import runner, upsert
from area_analytics.workspace import checkpointed, fresh_folder, stored


def _tables(spark: SparkSession, folder: str) -> StudyTables:
    return StudyTables(spark, folder)


def _clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return complaints.clean_complaints(_tables(spark, folder).complaint_lines)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return inspections.enrich_inspections(_tables(spark, folder).inspection_lines)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return complaints.complaint_counts_by_zip(_clean_complaints(spark, folder))


def _analysis(spark: SparkSession, folder: str) -> DataFrame:
    scorecard = analysis.zip_scorecard(_enriched(spark, folder))
    return analysis.zip_analysis(_counts(spark, folder), scorecard)


# --- complaints -----------------------------------------------------------------------


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct five-field complaint tuples with their line multiplicity."""
    return _clean_complaints(spark, folder)


def typed_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Clean complaints with an integer ZIP and six-decimal coordinates."""
    return complaints.typed_complaints(_clean_complaints(spark, folder))


def complaint_counts_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean complaints per typed ZIP."""
    return _counts(spark, folder)


def top_complaint_zips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ZIPs with most distinct clean complaints."""
    return complaints.top_complaint_zips(_counts(spark, folder))


def profile_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the clean complaints."""
    return complaints.profile_complaints(_clean_complaints(spark, folder))


def monthly_complaint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean complaints per ZIP and month of creation."""
    return complaints.monthly_complaint_counts(_clean_complaints(spark, folder))


def complaint_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean complaints per exact borough text."""
    return complaints.complaint_borough_counts(_clean_complaints(spark, folder))


def count_complaint_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw complaint lines that are neither empty nor headers, labelled."""
    return complaints.count_complaint_records(_tables(spark, folder).complaint_lines)


def complaint_line_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Token-count histogram of the raw complaint lines."""
    return profiling.line_widths(_tables(spark, folder).complaint_lines)


def complaint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw complaint lines the cleaning drops, with the reason."""
    return complaints.complaint_rejects(_tables(spark, folder).complaint_lines)


def complaint_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint keys found on several export lines, with versions and files."""
    return complaints.complaint_key_versions(_tables(spark, folder).complaint_lines)


# --- inspections ----------------------------------------------------------------------


def clean_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection pass 1: distinct valid eight-field rows."""
    return inspections.clean_inspections(_tables(spark, folder).inspection_lines)


def enrich_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection pass 2: normalised grade, high-score flag, distinct rows."""
    return _enriched(spark, folder)


def inspection_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per borough text."""
    return profiling.value_counts(_enriched(spark, folder), "borough")


def inspection_critical_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per critical flag."""
    return profiling.value_counts(_enriched(spark, folder), "critical")


def inspection_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per normalised grade."""
    return profiling.value_counts(_enriched(spark, folder), "grade")


def inspection_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the enriched inspections under the line-count profile's label."""
    return inspections.inspection_line_count(_enriched(spark, folder))


def inspection_distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed ZIPs among enriched inspections."""
    return inspections.inspection_distinct_zips(_tables(spark, folder).inspection_lines)


def inspection_line_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Token-count histogram of the raw inspection lines."""
    return profiling.line_widths(_tables(spark, folder).inspection_lines)


def inspection_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw inspection lines failing pass 1, with the first failed check."""
    return inspections.inspection_rejects(_tables(spark, folder).inspection_lines)


def inspections_for_zip(spark: SparkSession, folder: str, zip_code: int = 10001) -> DataFrame:
    """All enriched inspection rows of one ZIP."""
    return inspections.inspections_for_zip(_enriched(spark, folder), zip_code)


def high_score_counts_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP, enriched rows flagged high and their share."""
    return inspections.high_score_counts_by_zip(_enriched(spark, folder))


# --- per-area analysis ----------------------------------------------------------------


def zip_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ZIP mean score, percent critical and numeric grade."""
    return analysis.zip_scorecard(_enriched(spark, folder))


def zip_letter_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-grade scorecard keeping ZIPs without scores."""
    return analysis.zip_letter_grades(_enriched(spark, folder))


def zip_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint counts beside the inspection scorecard, per ZIP on both sides."""
    return _analysis(spark, folder)


def zip_analysis_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 30 rows of the ZIP analysis in ZIP order."""
    return analysis.zip_analysis_preview(_analysis(spark, folder))


def zip_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of complaint count with percent critical, mean score and grade."""
    return analysis.zip_correlations(_analysis(spark, folder))


def zip_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed ZIPs per numeric grade."""
    return analysis.zip_grade_counts(_analysis(spark, folder))


def zip_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs with complaints but no scores, and with scores but no complaints."""
    return analysis.zip_coverage_gaps(_counts(spark, folder), _enriched(spark, folder))


def borough_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint counts beside inspection measures per borough, any case."""
    return analysis.borough_analysis(_clean_complaints(spark, folder), _enriched(spark, folder))


def unknown_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ZIPs the ZIP lookup does not know, per dataset."""
    t = _tables(spark, folder)
    return analysis.unknown_zips(_clean_complaints(spark, folder), _enriched(spark, folder), t.zip_areas)


def zip_borough_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection boroughs that disagree with the ZIP lookup, per ZIP."""
    return analysis.zip_borough_conflicts(_enriched(spark, folder), _tables(spark, folder).zip_areas)


# --- audit, ingestion and merging ----------------------------------------------------


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after each cleaning stage of both exports."""
    t = _tables(spark, folder)
    return audit.cleaning_stage_counts(t.complaint_lines, t.inspection_lines)


def ingest_complaint_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed complaint table and its quarantine; return the written table.

    Side effect: both are written under a fresh folder in the shared checkpoint folder.
    """
    out = fresh_folder(spark, "complaint-exports")
    ingest.ingest_complaints_job(_tables(spark, folder).complaint_lines, out)
    return ingest.read_ingested(spark, out, ingest.COMPLAINT_SCHEMA)


def ingest_inspection_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed inspection table and its quarantine; return the written table."""
    out = fresh_folder(spark, "inspection-exports")
    ingest.ingest_inspections_job(_tables(spark, folder).inspection_lines, out)
    return ingest.read_ingested(spark, out, ingest.INSPECTION_SCHEMA)


def upsert_complaints_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every complaint key, built by the resumable keyed merge.

    Side effect: the keyed table and the merge checkpoint are written under a fresh
    folder in the shared checkpoint folder.
    """
    out = fresh_folder(spark, "keyed-complaints")
    lines = runner.line_stream(spark, _line_table_path(folder, COMPLAINT_LINES))
    runner.run(upsert.start_merge(lines, f"{out}/table", f"{out}/checkpoint"))
    return upsert.current_complaints(spark, f"{out}/table")


def late_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint lines delivered later than the month after their creation month."""
    return ingest.late_complaints(ingest.ingest_complaint_exports(_tables(spark, folder).complaint_lines))


# --- model ---------------------------------------------------------------------------


def zip_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model input per analysed ZIP: grade label, [complaints, mean score] features."""
    return model.zip_model_features(_analysis(spark, folder))


def zip_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded-hash 70/30 train/test flag per analysed ZIP."""
    return model.zip_train_test_split(_analysis(spark, folder))


def zip_grade_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the grade classifier, save it, and predict the held-out ZIPs.

    Side effect: fits the model and saves it under the shared checkpoint folder.
    """
    analysis_table = model.materialise(_analysis(spark, folder))
    return model.zip_grade_classifier(analysis_table, fresh_folder(spark, "zip-grade-model"))


def zip_grade_classifier_no_leak(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier on complaint count and percent critical, which do not hold the label."""
    analysis_table = model.materialise(_analysis(spark, folder))
    return model.zip_grade_classifier(
        analysis_table, fresh_folder(spark, "zip-grade-model-no-leak"), features=model.NO_LEAK_FEATURES
    )


def study_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study, raw exports to the four-line report, written as one text file.

    The per-ZIP analysis is built once and checkpointed; correlations, training and
    testing all read that checkpoint.
    """
    analysis_table = model.materialise(_analysis(spark, folder))
    report = checkpointed(model.study_report(analysis_table))
    sinks.write_report(report, fresh_folder(spark, "study-report"))
    return report


# --- approximate profiles --------------------------------------------------------------


def approx_complaint_distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct complaint ZIPs."""
    return approx.approx_complaint_distinct_zips(_tables(spark, folder).complaint_lines)


def approx_median_score_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median inspection score per ZIP."""
    return approx.approx_median_score_by_zip(_enriched(spark, folder))


def approx_top_complaint_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten ZIPs with most complaints, without the tuple shuffle."""
    return approx.approx_top_complaint_zips(_tables(spark, folder).complaint_lines)


# --- written extracts ------------------------------------------------------------------


def roundtrip_clean_complaints_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean complaints as a headed CSV folder and read it back trimmed."""
    path = fresh_folder(spark, "clean-complaints-csv")
    roundtrip.write_clean_complaints_csv(_clean_complaints(spark, folder), path)
    return roundtrip.read_clean_complaints_csv(spark, path)


def roundtrip_clean_inspections_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched inspections as one sorted CSV file and read it back."""
    path = fresh_folder(spark, "enriched-inspections-csv")
    roundtrip.write_enriched_csv(_enriched(spark, folder), path)
    return roundtrip.read_enriched_csv(spark, path)


# --- streams ---------------------------------------------------------------------------


def _line_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_complaint_counts_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Run the complaint-count stream over the complaint line table; return its result."""
    out = fresh_folder(spark, "stream-complaint-counts")
    lines = runner.line_stream(spark, _line_table_path(folder, COMPLAINT_LINES))
    result = stream_complaints.complaint_counts_by_zip(lines)
    runner.run(runner.start_complete(result, f"{out}/table", f"{out}/checkpoint"))
    return runner.read_current(spark, f"{out}/table", result.schema)


def stream_monthly_complaint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly complaint-count stream; return its result table."""
    out = fresh_folder(spark, "stream-monthly-counts")
    lines = runner.line_stream(spark, _line_table_path(folder, COMPLAINT_LINES))
    result = stream_complaints.monthly_complaint_counts(lines)
    runner.run(runner.start_complete(result, f"{out}/table", f"{out}/checkpoint"))
    return runner.read_current(spark, f"{out}/table", result.schema)


def stream_clean_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inspection cleaning stream (rows and quarantine); return the rows written."""
    out = fresh_folder(spark, "stream-clean-inspections")
    lines = runner.line_stream(spark, _line_table_path(folder, INSPECTION_LINES))
    runner.run(
        runner.start_append(stream_inspections.enriched_rows(lines), f"{out}/rows", f"{out}/checkpoint-rows"),
        runner.start_append(stream_inspections.rejected_lines(lines), f"{out}/quarantine", f"{out}/checkpoint-quarantine"),
    )
    return spark.read.parquet(f"{out}/rows").select(*inspections.ENRICHED_COLUMNS)


def stream_zip_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ZIP analysis stream over both line tables; return its result table."""
    out = fresh_folder(spark, "stream-zip-analysis")
    c = runner.line_stream(spark, _line_table_path(folder, COMPLAINT_LINES))
    i = runner.line_stream(spark, _line_table_path(folder, INSPECTION_LINES))
    result = stream_analysis.zip_analysis_from_totals(stream_analysis.zip_analysis_totals(c, i))
    runner.run(runner.start_complete(result, f"{out}/table", f"{out}/checkpoint"))
    return runner.read_current(spark, f"{out}/table", result.schema)


# --- follow-up analyses ------------------------------------------------------------------


def complaint_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP, how many current complaints closed and how many days closing took."""
    current = ingest.upsert_complaints_by_key(_tables(spark, folder).complaint_lines)
    return followups.complaint_resolution_days(current)


def restaurant_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and inspection, the score and its change from the previous one."""
    return followups.restaurant_score_trend(ingest.ingest_inspection_exports(_tables(spark, folder).inspection_lines))


def zip_monthly_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP and month, complaints created beside that month's inspection scorecard."""
    return followups.zip_monthly_analysis(_clean_complaints(spark, folder), _enriched(spark, folder))


# --- restaurants and incidents -------------------------------------------------------------


def _typed_inspections(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_inspection_exports(_tables(spark, folder).inspection_lines)


def _current_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.current_complaints(_tables(spark, folder).complaint_lines)


def restaurant_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every restaurant with its latest inspection and posted grade, written as a table."""
    return stored(restaurants.restaurant_register(_typed_inspections(spark, folder)), "restaurant-register")


def violation_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per violation code, how often the next inspection cites it again."""
    return restaurants.violation_recurrence(_typed_inspections(spark, folder))


def time_to_high_score(spark: SparkSession, folder: str) -> DataFrame:
    """How long restaurants stay without a high score, by the grade they start with."""
    return restaurants.time_to_high_score(_typed_inspections(spark, folder))


def trace_complaints_to_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest restaurant of each complaint and its last score before it."""
    typed = stored(_typed_inspections(spark, folder), "typed-inspections")
    return incidents.trace_complaints(_current_complaints(spark, folder), typed)


def complaint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of complaints close together in place and time, whatever their ZIP."""
    return incidents.complaint_clusters(_current_complaints(spark, folder))


def inspection_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints near restaurants, week by week around their inspections."""
    typed = stored(_typed_inspections(spark, folder), "typed-inspections")
    return incidents.inspection_effect(_current_complaints(spark, folder), typed)


def complaint_outbreak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a ZIP has far more complaints than in the eight weeks before."""
    return surveillance.outbreak_alerts(_current_complaints(spark, folder))


def complaint_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected complaints per ZIP for the coming month, and for the last twelve beside the real ones."""
    return surveillance.complaint_forecast(_current_complaints(spark, folder))


def inspection_risk_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each of the last year's inspections was to end with a high score.

    Side effect: fits the model and saves it under the shared checkpoint folder.
    """
    path = fresh_folder(spark, "inspection-risk-model")
    return risk.inspection_risk_forecast(_typed_inspections(spark, folder), _current_complaints(spark, folder), path)


def complaint_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Whether ZIPs with worse inspections have more complaints, given their number of restaurants."""
    typed = _typed_inspections(spark, folder)
    return least_squares(
        stored(analysis.zip_observations(_analysis(spark, folder), typed), "zip-observations"),
        "row_count", ["restaurants", "average_score", "critical_percentage"],
    )
