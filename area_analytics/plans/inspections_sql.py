"""Reference SQL for the inspection reports (DuckDB dialect, tables under their own names),
compared row for row with the Spark plans by the tests."""

INSPECTION_TOKENS_CTE = """inspection_tokens AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS t
  FROM inspection_lines)"""

INSPECTION_FIELDS_CTE = """inspection_fields AS (
  SELECT line_id, value, len(t) AS tokens,
         t[3] AS borough, t[6] AS zip, t[9] AS inspected, t[-14] AS critical, t[-13] AS score,
         t[-12] AS grade, t[-8] AS latitude, t[-7] AS longitude
  FROM inspection_tokens)"""

BOROUGH_OK = "borough IN ('Manhattan', 'Brooklyn', 'Bronx', 'Queens', 'Staten Island', '')"
ZIP_OK = "regexp_full_match(zip, '[0-9]*')"
CRITICAL_OK = "critical IN ('Critical', 'Not Critical', 'Not Applicable', '')"
SCORE_OK = "regexp_full_match(score, '[0-9]*')"
GRADE_OK = "contains('ABCPNZ', grade)"

VALID_INSPECTIONS_CTE = f"""valid_inspections AS (
  SELECT * FROM inspection_fields
  WHERE tokens >= 14 AND {BOROUGH_OK} AND {ZIP_OK} AND {CRITICAL_OK} AND {SCORE_OK} AND {GRADE_OK})"""

CLEAN_INSPECTIONS_CTE = """clean_inspections AS (
  SELECT DISTINCT borough, zip, inspected, critical, score, grade, latitude, longitude
  FROM valid_inspections)"""

ENRICH_INSPECTIONS_CTE = """enrich_inspections AS (
  SELECT DISTINCT borough, zip, inspected, critical, score,
         CASE WHEN grade IN ('N', 'Z', '') THEN 'N' ELSE grade END AS grade, latitude, longitude,
         CAST(CASE WHEN TRY_CAST(score AS INTEGER) IS NULL THEN NULL
                   WHEN TRY_CAST(score AS INTEGER) > 17 THEN 1 ELSE 0 END AS INTEGER) AS high_score
  FROM clean_inspections)"""

WITH_ENRICHED = (
    f"WITH {INSPECTION_TOKENS_CTE},\n{INSPECTION_FIELDS_CTE},\n{VALID_INSPECTIONS_CTE},\n"
    f"{CLEAN_INSPECTIONS_CTE},\n{ENRICH_INSPECTIONS_CTE}"
)

# Digit text as a 32-bit integer (empty or too large gives null).
TYPED_INSPECTION_ZIP = "TRY_CAST(NULLIF(zip, '') AS INTEGER)"

CLEAN_INSPECTIONS_SQL = f"{WITH_ENRICHED}\nSELECT * FROM clean_inspections"

ENRICH_INSPECTIONS_SQL = f"{WITH_ENRICHED}\nSELECT * FROM enrich_inspections"

INSPECTION_BOROUGH_COUNTS_SQL = f"{WITH_ENRICHED}\nSELECT borough, count(*) AS n FROM enrich_inspections GROUP BY 1"

INSPECTION_CRITICAL_COUNTS_SQL = f"{WITH_ENRICHED}\nSELECT critical, count(*) AS n FROM enrich_inspections GROUP BY 1"

INSPECTION_GRADE_COUNTS_SQL = f"{WITH_ENRICHED}\nSELECT grade, count(*) AS n FROM enrich_inspections GROUP BY 1"

INSPECTION_LINE_COUNT_SQL = f"""{WITH_ENRICHED}
SELECT 'Total Unique Zipcodes:' AS label, count(*) AS n FROM enrich_inspections"""

INSPECTION_DISTINCT_ZIPS_SQL = f"""{WITH_ENRICHED}
SELECT count(*) AS n FROM (SELECT DISTINCT {TYPED_INSPECTION_ZIP} AS zip FROM enrich_inspections)"""

INSPECTION_LINE_WIDTHS_SQL = f"""WITH {INSPECTION_TOKENS_CTE}
SELECT CAST(len(t) AS INTEGER) AS tokens, count(*) AS lines FROM inspection_tokens GROUP BY 1"""

INSPECTION_REJECTS_SQL = f"""WITH {INSPECTION_TOKENS_CTE},
{INSPECTION_FIELDS_CTE}
SELECT line_id, CASE WHEN tokens < 14 THEN 'short' WHEN NOT ({BOROUGH_OK}) THEN 'borough'
                     WHEN NOT ({ZIP_OK}) THEN 'zip' WHEN NOT ({CRITICAL_OK}) THEN 'critical'
                     WHEN NOT ({SCORE_OK}) THEN 'score' ELSE 'grade' END AS reason
FROM inspection_fields
WHERE tokens < 14 OR NOT ({BOROUGH_OK} AND {ZIP_OK} AND {CRITICAL_OK} AND {SCORE_OK} AND {GRADE_OK})"""

INSPECTIONS_FOR_ZIP_SQL = f"""{WITH_ENRICHED}
SELECT * FROM enrich_inspections WHERE {TYPED_INSPECTION_ZIP} = 10001"""

HIGH_SCORE_COUNTS_BY_ZIP_SQL = f"""{WITH_ENRICHED}
SELECT zip, rows, flagged, high, CASE WHEN flagged > 0 THEN high / flagged END AS high_share
FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, count(*) AS rows, count(high_score) AS flagged,
             count(*) FILTER (WHERE high_score = 1) AS high
      FROM enrich_inspections GROUP BY 1)"""
