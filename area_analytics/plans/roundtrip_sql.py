"""Reference SQL for the written extracts read back (DuckDB dialect)."""

from area_analytics.plans.complaints_sql import CLEAN_COMPLAINTS_CTE, COMPLAINT_TOKENS_CTE
from area_analytics.plans.inspections_sql import WITH_ENRICHED


def _trimmed(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '') AS {c}"


ROUNDTRIP_CLEAN_COMPLAINTS_CSV_SQL = f"""WITH {COMPLAINT_TOKENS_CTE},
{CLEAN_COMPLAINTS_CTE}
SELECT {', '.join(_trimmed(c) for c in ['created', 'zip', 'borough', 'latitude', 'longitude'])}, copies
FROM clean_complaints"""

ROUNDTRIP_CLEAN_INSPECTIONS_CSV_SQL = f"""{WITH_ENRICHED}
SELECT {', '.join(f"NULLIF({c}, '') AS {c}" for c in ['borough', 'zip', 'inspected', 'critical', 'score', 'grade', 'latitude', 'longitude'])},
       high_score
FROM enrich_inspections"""
