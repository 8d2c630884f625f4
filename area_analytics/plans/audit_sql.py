"""Reference SQL for the cleaning audit (DuckDB dialect, tables under their own names)."""

from area_analytics.plans.complaints_sql import CLEAN_COMPLAINTS_CTE, COMPLAINT_TOKENS_CTE
from area_analytics.plans.inspections_sql import WITH_ENRICHED

CLEANING_STAGE_COUNTS_SQL = f"""{WITH_ENRICHED},
{COMPLAINT_TOKENS_CTE},
{CLEAN_COMPLAINTS_CTE}
SELECT 'complaint_raw' AS stage, (SELECT count(*) FROM complaint_lines) AS n
UNION ALL SELECT 'complaint_kept', (SELECT coalesce(sum(copies), 0) FROM clean_complaints)
UNION ALL SELECT 'complaint_clean', (SELECT count(*) FROM clean_complaints)
UNION ALL SELECT 'inspection_raw', (SELECT count(*) FROM inspection_lines)
UNION ALL SELECT 'inspection_valid', (SELECT count(*) FROM valid_inspections)
UNION ALL SELECT 'inspection_clean', (SELECT count(*) FROM clean_inspections)
UNION ALL SELECT 'inspection_enriched', (SELECT count(*) FROM enrich_inspections)"""
