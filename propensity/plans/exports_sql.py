"""DuckDB SQL equivalents of the CSV jobs, reading raw lines from ``export_lines``."""

from propensity.plans.cleaning_sql import OUTLIER_REMOVAL_CTES
from propensity.plans.profiling_sql import SUMMARY_BY_STAGE

SPLIT_LINES_CTE = """
split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
        THEN [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
              FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
        END AS f
    FROM export_lines
)"""

LOADED_CTES = f"""{SPLIT_LINES_CTE},
judged AS (
    SELECT *, CASE
        WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN len(f) = 10
            AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
            AND list_bool_and([
                n IS NULL OR regexp_full_match(n, '[+-]?[0-9]+') AND try_cast(n AS INT) IS NOT NULL
                FOR n IN [f[6], f[8], f[9]]])
            THEN 'good'
        ELSE 'bad' END AS verdict
    FROM split
),
delivered AS (
    SELECT file_name, try_cast(f[1] AS BIGINT) AS call_id, f[2] AS marital, f[3] AS education,
           f[4] AS in_default, f[5] AS housing, try_cast(f[6] AS INT) AS balance, f[7] AS contact,
           try_cast(f[8] AS INT) AS duration, try_cast(f[9] AS INT) AS campaign, f[10] AS y
    FROM judged WHERE verdict = 'good'
),
loaded AS (SELECT * EXCLUDE (file_name) FROM delivered)"""

CSV_INGEST = f"WITH {LOADED_CTES} SELECT * FROM loaded"

PROFILE_EXPORT = f"WITH {LOADED_CTES}, {SUMMARY_BY_STAGE}"

CLEAN_EXPORT = f"""WITH {LOADED_CTES},
valid AS (SELECT * FROM loaded WHERE balance >= 0), {OUTLIER_REMOVAL_CTES}
SELECT * FROM clean"""

CSV_FILE_AUDIT = f"""WITH {LOADED_CTES}
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict = 'bad') AS bad_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       min(line_no) FILTER (verdict = 'bad') AS first_bad_line
FROM judged GROUP BY file_name"""

CSV_INFERRED_SCHEMA = rf"""WITH {SPLIT_LINES_CTE},
header AS (SELECT line_text, f FROM split WHERE line_no = 1 ORDER BY line_id LIMIT 1),
names AS (SELECT generate_subscripts(f, 1) AS column_no, unnest(f) AS column_name FROM header),
fields AS (
    SELECT generate_subscripts(split.f, 1) AS column_no, unnest(split.f) AS value
    FROM split JOIN header ON len(split.f) = len(header.f) AND split.line_text <> header.line_text
    WHERE line_no <> 1
),
widths AS (
    SELECT column_no, CASE
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
            THEN if(try_cast(value AS INT) IS NULL, 2, 1)
        WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
        ELSE 4 END AS width
    FROM fields WHERE value IS NOT NULL
)
SELECT column_no::INT AS column_no, column_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS type_name,
       count(width) AS value_count
FROM names LEFT JOIN widths USING (column_no)
GROUP BY 1, 2"""
