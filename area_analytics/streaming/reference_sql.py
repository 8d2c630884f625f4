"""Reference SQL for the streams' final results (DuckDB dialect).

After the whole input has arrived, each stream's result equals its batch report, so the
reference is the batch report's SQL.
"""

from area_analytics.plans.analysis_sql import ZIP_ANALYSIS_SQL
from area_analytics.plans.complaints_sql import COMPLAINT_COUNTS_BY_ZIP_SQL, MONTHLY_COMPLAINT_COUNTS_SQL
from area_analytics.plans.inspections_sql import ENRICH_INSPECTIONS_SQL

STREAM_COMPLAINT_COUNTS_BY_ZIP_SQL = COMPLAINT_COUNTS_BY_ZIP_SQL
STREAM_MONTHLY_COMPLAINT_COUNTS_SQL = MONTHLY_COMPLAINT_COUNTS_SQL
STREAM_CLEAN_INSPECTIONS_SQL = ENRICH_INSPECTIONS_SQL
STREAM_ZIP_ANALYSIS_SQL = ZIP_ANALYSIS_SQL
