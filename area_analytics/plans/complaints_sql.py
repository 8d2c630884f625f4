"""Reference SQL for the complaint reports, in DuckDB's dialect over tables registered
under their own names. The tests run these against the same small tables as the Spark
plans and compare the results row for row.

Shared pieces are common table expressions; each report constant is a full query.
"""

# Quote-blind tokens: split at every comma after dropping trailing commas; an all-comma
# line has no tokens, an empty line one empty token.
COMPLAINT_TOKENS_CTE = """complaint_tokens AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS t
  FROM complaint_lines)"""

CLEAN_COMPLAINTS_CTE = """clean_complaints AS (
  SELECT t[2] AS created, t[9] AS zip, t[24] AS borough, t[36] AS latitude, t[37] AS longitude,
         count(*) AS copies
  FROM complaint_tokens
  WHERE value <> '' AND NOT starts_with(value, 'U') AND len(t) = 39
  GROUP BY ALL)"""

# Text with surrounding white space removed, as a 32-bit integer when it is one.
TRIMMED_ZIP = "regexp_replace(zip, '^\\s+|\\s+$', '', 'g')"
TYPED_COMPLAINT_ZIP = (
    f"CASE WHEN regexp_full_match({TRIMMED_ZIP}, '[+-]?[0-9]+') THEN TRY_CAST({TRIMMED_ZIP} AS INTEGER) END"
)

COMPLAINT_COUNTS_CTE = f"""complaint_counts AS (
  SELECT {TYPED_COMPLAINT_ZIP} AS zip, count(*) AS row_count FROM clean_complaints GROUP BY 1)"""

_WITH_CLEAN = f"WITH {COMPLAINT_TOKENS_CTE},\n{CLEAN_COMPLAINTS_CTE}"

CLEAN_COMPLAINTS_SQL = f"{_WITH_CLEAN}\nSELECT * FROM clean_complaints"

TYPED_COMPLAINTS_SQL = f"""{_WITH_CLEAN}
SELECT created, {TYPED_COMPLAINT_ZIP} AS zip, borough,
       TRY_CAST(latitude AS DECIMAL(10,6)) AS latitude, TRY_CAST(longitude AS DECIMAL(10,6)) AS longitude,
       copies
FROM clean_complaints"""

COMPLAINT_COUNTS_BY_ZIP_SQL = f"{_WITH_CLEAN},\n{COMPLAINT_COUNTS_CTE}\nSELECT * FROM complaint_counts"

TOP_COMPLAINT_ZIPS_SQL = f"""{_WITH_CLEAN},
{COMPLAINT_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, zip) AS INTEGER) AS rank, zip, row_count
FROM complaint_counts WHERE zip IS NOT NULL
ORDER BY rank LIMIT 10"""

MONTHLY_COMPLAINT_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT zip, month, count(*) AS n FROM (
  SELECT {TYPED_COMPLAINT_ZIP} AS zip,
         CAST(date_trunc('month', try_strptime(created, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month
  FROM clean_complaints)
WHERE month IS NOT NULL GROUP BY ALL"""

COMPLAINT_BOROUGH_COUNTS_SQL = f"{_WITH_CLEAN}\nSELECT borough, count(*) AS n FROM clean_complaints GROUP BY 1"

PROFILE_COMPLAINTS_SQL = f"""{_WITH_CLEAN},
typed AS (
  SELECT {TYPED_COMPLAINT_ZIP} AS zip, borough,
         TRY_CAST(latitude AS DECIMAL(10,6)) AS lat, TRY_CAST(longitude AS DECIMAL(10,6)) AS lon
  FROM clean_complaints),
per_zip AS (SELECT zip, count(*) AS n FROM typed GROUP BY 1)
SELECT CAST(5 AS INTEGER) AS n_columns,
       (SELECT count(*) FROM per_zip) AS distinct_zips,
       (SELECT list_sort(list(DISTINCT borough)) FROM typed) AS boroughs,
       (SELECT CAST(avg(lat) AS DOUBLE) FROM typed) AS mean_latitude,
       (SELECT CAST(avg(lon) AS DOUBLE) FROM typed) AS mean_longitude,
       (SELECT zip FROM per_zip WHERE zip IS NOT NULL ORDER BY n DESC, zip LIMIT 1) AS top_zip"""

COUNT_COMPLAINT_RECORDS_SQL = """SELECT 'Lines in original dataset, before cleaning' AS label, count(*) AS records
FROM complaint_lines WHERE value <> '' AND NOT starts_with(value, 'U')"""

COMPLAINT_LINE_WIDTHS_SQL = f"""WITH {COMPLAINT_TOKENS_CTE}
SELECT CAST(len(t) AS INTEGER) AS tokens, count(*) AS lines FROM complaint_tokens GROUP BY 1"""

COMPLAINT_REJECTS_SQL = f"""WITH {COMPLAINT_TOKENS_CTE}
SELECT line_id,
       CASE WHEN value = '' THEN 'empty' WHEN starts_with(value, 'U') THEN 'header' ELSE 'width' END AS reason,
       CAST(len(t) AS INTEGER) AS tokens
FROM complaint_tokens
WHERE value = '' OR starts_with(value, 'U') OR len(t) <> 39"""

COMPLAINT_KEY_VERSIONS_SQL = """SELECT unique_key, count(*) AS lines, count(DISTINCT version) AS versions,
       count(DISTINCT file_name) AS files
FROM (SELECT split_part(value, ',', 1) AS unique_key,
             CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS version, file_name
      FROM complaint_lines WHERE value <> '' AND NOT starts_with(value, 'U'))
GROUP BY 1 HAVING count(*) >= 2"""
