"""Reference SQL for the single building blocks (DuckDB dialect, tables under their own
names), compared row for row with :mod:`area_analytics.blocks` by the tests."""

from area_analytics.plans.analysis_sql import ZIP_GROUPS_CTE, half_up
from area_analytics.plans.complaints_sql import (
    CLEAN_COMPLAINTS_CTE,
    COMPLAINT_COUNTS_CTE,
    COMPLAINT_TOKENS_CTE,
    TYPED_COMPLAINT_ZIP,
)
from area_analytics.plans.inspections_sql import (
    BOROUGH_OK,
    CRITICAL_OK,
    GRADE_OK,
    INSPECTION_FIELDS_CTE,
    INSPECTION_TOKENS_CTE,
    SCORE_OK,
    TYPED_INSPECTION_ZIP,
    WITH_ENRICHED,
    ZIP_OK,
)

_WIDE = f"WITH {INSPECTION_TOKENS_CTE},\n{INSPECTION_FIELDS_CTE}\n"
_CLEAN = f"WITH {COMPLAINT_TOKENS_CTE},\n{CLEAN_COMPLAINTS_CTE}"

FILTER_HEADER_PREFIX_SQL = "SELECT line_id, value FROM complaint_lines WHERE value <> '' AND NOT starts_with(value, 'U')"

FILTER_FIELD_COUNT_SQL = f"WITH {COMPLAINT_TOKENS_CTE}\nSELECT line_id, value FROM complaint_tokens WHERE len(t) = 39"

PROJECT_BY_POSITION_SQL = f"""WITH {COMPLAINT_TOKENS_CTE}
SELECT line_id, t[2] AS created, t[9] AS zip, t[24] AS borough, t[36] AS latitude, t[37] AS longitude
FROM complaint_tokens WHERE len(t) = 39"""

PROJECT_FROM_BOTH_ENDS_SQL = f"""{_WIDE}SELECT line_id, borough, zip, inspected, critical, score, grade, latitude, longitude
FROM inspection_fields WHERE tokens >= 14"""

FILTER_IN_DOMAIN_SQL = f"{_WIDE}SELECT line_id, borough, critical FROM inspection_fields WHERE tokens >= 14 AND {BOROUGH_OK} AND {CRITICAL_OK}"

FILTER_DIGITS_SQL = f"{_WIDE}SELECT line_id, zip, score FROM inspection_fields WHERE tokens >= 14 AND {ZIP_OK} AND {SCORE_OK}"

FILTER_GRADE_CODE_SQL = f"{_WIDE}SELECT line_id, grade FROM inspection_fields WHERE tokens >= 14 AND {GRADE_OK}"

FILTER_HEADER_ROW_SQL = f"""WITH {COMPLAINT_TOKENS_CTE}
SELECT * FROM (SELECT line_id, t[2] AS created, t[9] AS zip, t[24] AS borough, t[36] AS latitude, t[37] AS longitude
               FROM complaint_tokens WHERE len(t) > 36)
WHERE NOT (created IS NOT DISTINCT FROM 'Created Date' AND zip IS NOT DISTINCT FROM 'Incident Zip'
           AND borough IS NOT DISTINCT FROM 'Borough' AND latitude IS NOT DISTINCT FROM 'Latitude'
           AND longitude IS NOT DISTINCT FROM 'Longitude')"""

PROJECT_RENAME_SQL = f"{WITH_ENRICHED}\nSELECT zip, critical, score FROM enrich_inspections"

FILTER_NOT_NULL_SQL = f"""{WITH_ENRICHED},
{ZIP_GROUPS_CTE}
SELECT zip, average_score, critical_percentage FROM zip_groups WHERE average_score IS NOT NULL"""

COUNT_DISTINCT_KEYS_SQL = f"{_CLEAN}\nSELECT count(*) AS n FROM (SELECT DISTINCT {TYPED_COMPLAINT_ZIP} FROM clean_complaints)"

DISTINCT_VALUES_SQL = f"{_CLEAN}\nSELECT DISTINCT borough FROM clean_complaints"

MEAN_COORDINATES_SQL = f"""{_CLEAN}
SELECT CAST(avg(TRY_CAST(latitude AS DECIMAL(10,6))) AS DOUBLE) AS mean_latitude,
       CAST(avg(TRY_CAST(longitude AS DECIMAL(10,6))) AS DOUBLE) AS mean_longitude
FROM clean_complaints"""

GROUP_MEAN_ROUNDED_SQL = f"""{WITH_ENRICHED}
SELECT zip, {half_up('sum(s)', 'count(s)')} AS average_score
FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, TRY_CAST(score AS INTEGER) AS s FROM enrich_inspections) GROUP BY zip"""

GROUP_CONDITIONAL_PCT_SQL = f"""{WITH_ENRICHED}
SELECT zip, {half_up("100 * count(*) FILTER (WHERE critical = 'Critical')", 'count(*)')} AS critical_percentage
FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, critical FROM enrich_inspections) GROUP BY zip"""

TOP_FREQUENT_KEY_SQL = f"""{_CLEAN},
{COMPLAINT_COUNTS_CTE}
SELECT zip, row_count FROM complaint_counts WHERE zip IS NOT NULL ORDER BY row_count DESC, zip LIMIT 1"""

SPLIT_FIELDS_SQL = f"WITH {COMPLAINT_TOKENS_CTE}\nSELECT line_id, t AS tokens FROM complaint_tokens"

JOIN_FIELDS_SQL = f"""{WITH_ENRICHED}
SELECT concat_ws(',', borough, zip, inspected, critical, score, grade, latitude, longitude,
                 coalesce(CAST(high_score AS VARCHAR), '')) AS value
FROM enrich_inspections"""

ARRAY_TO_COLUMNS_SQL = f"""WITH {COMPLAINT_TOKENS_CTE}
SELECT line_id, t[1] AS unique_key, t[2] AS created, t[3] AS closed, t[4] AS agency, t[5] AS agency_name
FROM complaint_tokens WHERE len(t) = 39"""

CAST_INT_SQL = f"""{WITH_ENRICHED}
SELECT {TYPED_INSPECTION_ZIP} AS zip, TRY_CAST(NULLIF(score, '') AS INTEGER) AS score FROM enrich_inspections"""

SINK_DELIMITED_SQL = JOIN_FIELDS_SQL

SINK_KEY_COUNT_SQL = f"{WITH_ENRICHED}\nSELECT borough || chr(9) || CAST(count(*) AS VARCHAR) AS value FROM enrich_inspections GROUP BY borough"

STRIP_EDGES_SQL = f"""{_CLEAN}
SELECT created, zip, borough, latitude, last_field, substr(last_field, 2, greatest(length(last_field) - 4, 0)) AS stripped
FROM (SELECT *, '"' || longitude || chr(9) || CAST(copies AS VARCHAR) || '"' AS last_field FROM clean_complaints)"""

SCAN_TEXT_LINES_SQL = "SELECT regexp_replace(value, '\\r$', '') AS value FROM complaint_lines"
