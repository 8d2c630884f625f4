"""Reference SQL for the per-area analysis (DuckDB dialect, tables under their own names),
compared row for row with the Spark plans by the tests."""

from area_analytics.plans.complaints_sql import (
    CLEAN_COMPLAINTS_CTE,
    COMPLAINT_COUNTS_CTE,
    COMPLAINT_TOKENS_CTE,
    TYPED_COMPLAINT_ZIP,
)
from area_analytics.plans.inspections_sql import TYPED_INSPECTION_ZIP, WITH_ENRICHED


def half_up(numerator: str, denominator: str) -> str:
    """Exact half-up rounding of a ratio of non-negative integers to 2 decimals."""
    return (
        f"CASE WHEN ({denominator}) > 0 THEN CAST((200 * ({numerator}) + ({denominator})) "
        f"// (2 * ({denominator})) AS DOUBLE) / 100 END"
    )


ZIP_GROUPS_CTE = f"""zip_groups AS (
  SELECT zip, {half_up('sum(s)', 'count(s)')} AS average_score,
         {half_up("100 * count(*) FILTER (WHERE critical = 'Critical')", 'count(*)')} AS critical_percentage,
         count(*) AS rows
  FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, TRY_CAST(score AS INTEGER) AS s, critical FROM enrich_inspections)
  GROUP BY zip)"""

GRADE = "CAST(CASE WHEN average_score < 14 THEN 1.0 WHEN average_score < 28 THEN 2.0 ELSE 3.0 END AS DOUBLE)"

SCORECARD_CTE = f"""zip_scorecard AS (
  SELECT zip, average_score, {GRADE} AS zip_grade, critical_percentage
  FROM zip_groups WHERE average_score IS NOT NULL)"""

WITH_BOTH = (
    f"{WITH_ENRICHED},\n{COMPLAINT_TOKENS_CTE},\n{CLEAN_COMPLAINTS_CTE},\n{COMPLAINT_COUNTS_CTE},\n"
    f"{ZIP_GROUPS_CTE},\n{SCORECARD_CTE}"
)

ANALYSIS_CTE = """zip_analysis AS (
  SELECT c.zip, c.row_count, s.average_score, s.zip_grade, s.critical_percentage
  FROM complaint_counts c JOIN zip_scorecard s ON c.zip = s.zip)"""

WITH_ANALYSIS = f"{WITH_BOTH},\n{ANALYSIS_CTE}"

ZIP_SCORECARD_SQL = f"{WITH_ENRICHED},\n{ZIP_GROUPS_CTE},\n{SCORECARD_CTE}\nSELECT * FROM zip_scorecard ORDER BY zip NULLS FIRST"

ZIP_LETTER_GRADES_SQL = f"""{WITH_ENRICHED},
{ZIP_GROUPS_CTE}
SELECT zip, average_score,
       CASE WHEN average_score IS NULL THEN NULL WHEN average_score < 14 THEN 'A'
            WHEN average_score < 28 THEN 'B' ELSE 'C' END AS letter_grade,
       critical_percentage
FROM zip_groups"""

ZIP_ANALYSIS_SQL = f"{WITH_ANALYSIS}\nSELECT * FROM zip_analysis"

ZIP_ANALYSIS_PREVIEW_SQL = f"{WITH_ANALYSIS}\nSELECT * FROM zip_analysis ORDER BY zip LIMIT 30"

ZIP_GRADE_COUNTS_SQL = f"{WITH_ANALYSIS}\nSELECT zip_grade, count(*) AS zips FROM zip_analysis GROUP BY 1"


def _corr(y: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, row_count) > 0 AND regr_syy({y}, row_count) > 0 "
        f"THEN regr_sxy({y}, row_count) / sqrt(regr_sxx({y}, row_count) * regr_syy({y}, row_count)) END"
    )


ZIP_CORRELATIONS_SQL = f"""{WITH_ANALYSIS}
SELECT 'critical_percentage' AS y, {_corr('critical_percentage')} AS r FROM zip_analysis
UNION ALL SELECT 'average_score', {_corr('average_score')} FROM zip_analysis
UNION ALL SELECT 'zip_grade', {_corr('zip_grade')} FROM zip_analysis"""

ZIP_COVERAGE_GAPS_SQL = f"""{WITH_BOTH}
SELECT zip, 'complaints_only' AS side, row_count AS n FROM complaint_counts
WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM zip_scorecard WHERE zip IS NOT NULL)
UNION ALL
SELECT g.zip, 'inspections_only', g.rows FROM zip_groups g
WHERE g.zip IS NOT NULL AND g.average_score IS NOT NULL
  AND g.zip NOT IN (SELECT zip FROM complaint_counts WHERE zip IS NOT NULL)"""

BOROUGH_ANALYSIS_SQL = f"""{WITH_ENRICHED},
{COMPLAINT_TOKENS_CTE},
{CLEAN_COMPLAINTS_CTE},
c AS (SELECT lower(borough) AS borough, count(*) AS row_count FROM clean_complaints
      WHERE lower(borough) NOT IN ('', 'unspecified') GROUP BY 1),
i AS (SELECT borough, {half_up('sum(s)', 'count(s)')} AS average_score,
             {half_up("100 * count(*) FILTER (WHERE critical = 'Critical')", 'count(*)')} AS critical_percentage
      FROM (SELECT lower(borough) AS borough, TRY_CAST(score AS INTEGER) AS s, critical
            FROM enrich_inspections WHERE borough <> '')
      GROUP BY 1)
SELECT c.borough, c.row_count, i.average_score, i.critical_percentage
FROM c JOIN i ON c.borough = i.borough WHERE i.average_score IS NOT NULL"""

UNKNOWN_ZIPS_SQL = f"""{WITH_ENRICHED},
{COMPLAINT_TOKENS_CTE},
{CLEAN_COMPLAINTS_CTE},
r AS (SELECT 'complaints' AS side, {TYPED_COMPLAINT_ZIP} AS zip FROM clean_complaints
      UNION ALL SELECT 'inspections', {TYPED_INSPECTION_ZIP} FROM enrich_inspections)
SELECT side, zip, count(*) AS rows FROM r
WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM zip_areas)
GROUP BY 1, 2"""

ZIP_BOROUGH_CONFLICTS_SQL = f"""{WITH_ENRICHED}
SELECT e.zip, a.borough AS expected, count(*) AS mismatched, list_sort(list(DISTINCT e.borough)) AS found
FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, borough FROM enrich_inspections WHERE borough <> '') e
JOIN zip_areas a ON e.zip = a.zip
WHERE e.borough <> a.borough
GROUP BY 1, 2"""

ZIP_MONTHLY_ANALYSIS_SQL = f"""{WITH_ENRICHED},
{COMPLAINT_TOKENS_CTE},
{CLEAN_COMPLAINTS_CTE},
c AS (SELECT zip, month, count(*) AS complaints FROM (
        SELECT {TYPED_COMPLAINT_ZIP} AS zip,
               CAST(date_trunc('month', try_strptime(created, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month
        FROM clean_complaints)
      WHERE zip IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
i AS (SELECT zip, month, {half_up('sum(s)', 'count(s)')} AS average_score,
             {half_up("100 * count(*) FILTER (WHERE critical = 'Critical')", 'count(*)')} AS critical_percentage
      FROM (SELECT {TYPED_INSPECTION_ZIP} AS zip, TRY_CAST(score AS INTEGER) AS s, critical,
                   CAST(try_strptime(inspected, '%m/%d/%Y') AS DATE) AS day,
                   CAST(date_trunc('month', try_strptime(inspected, '%m/%d/%Y')) AS DATE) AS month
            FROM enrich_inspections)
      WHERE zip IS NOT NULL AND month IS NOT NULL AND day <> DATE '1900-01-01'
      GROUP BY zip, month)
SELECT c.zip, c.month, c.complaints, i.average_score, i.critical_percentage
FROM c JOIN i ON c.zip = i.zip AND c.month = i.month WHERE i.average_score IS NOT NULL"""
