"""DuckDB SQL equivalents of the profiling jobs."""

from propensity.plans.cleaning_sql import NUMERIC_VALUES_CTE, VALID_CTE

# Requires a preceding CTE named ``loaded``.
SUMMARY_BY_STAGE = """
staged AS (
    SELECT 'loaded' AS stage, * FROM loaded
    UNION ALL
    SELECT 'valid', * FROM loaded WHERE balance >= 0
)
SELECT stage, column_name, count(*) AS row_count, count(value) AS value_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value
FROM staged UNPIVOT INCLUDE NULLS (value FOR column_name IN (balance, duration, campaign))
GROUP BY ALL
UNION ALL
SELECT stage, column_name, count(*), count(value), NULL, NULL, min(value), max(value)
FROM staged UNPIVOT INCLUDE NULLS
    (value FOR column_name IN (marital, education, in_default, housing, contact, y))
GROUP BY stage, column_name"""

SUMMARY_STATS = f"WITH loaded AS (SELECT * FROM bank_calls), {SUMMARY_BY_STAGE}"

TABLE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE bank_calls)) AS column_count
FROM bank_calls"""

PREVIEW = "SELECT * FROM bank_calls ORDER BY call_id LIMIT 10"

VALID_ROWS = f"WITH {VALID_CTE} SELECT * FROM valid"

DISTINCT_ROWS = f"WITH {VALID_CTE} SELECT DISTINCT * FROM valid"

ACCURACY_BY_HOUSING = f"""WITH {VALID_CTE}
SELECT model_name, housing, count(*) AS row_count,
       avg(((score > 0.5) = (y = 'yes'))::INT) AS accuracy
FROM score_log JOIN (SELECT DISTINCT call_id, housing FROM valid) USING (call_id)
WHERE data_split = 'test' AND y IN ('yes', 'no') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY ALL"""

NULL_COUNTS = f"""WITH {VALID_CTE}
SELECT column_name, (SELECT count(*) FROM valid) AS row_count,
       (SELECT count(*) FROM valid) - filled AS null_count
FROM (SELECT count(COLUMNS(*)) FROM valid) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))"""

DUPLICATE_COUNT = f"""WITH {VALID_CTE},
different AS (
    SELECT 'all_columns' AS compared_on, count(*) AS distinct_count
    FROM (SELECT DISTINCT * FROM valid)
    UNION ALL
    SELECT 'campaign_columns', count(*)
    FROM (SELECT DISTINCT marital, education, in_default, housing, balance, contact, duration,
                          campaign, y
          FROM valid)
)
SELECT compared_on, (SELECT count(*) FROM valid) AS row_count, distinct_count,
       (SELECT count(*) FROM valid) - distinct_count AS surplus_count
FROM different"""

CATEGORY_DISTRIBUTION = f"""WITH {VALID_CTE}
SELECT column_name, category, y, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, y) AS class_share
FROM valid UNPIVOT INCLUDE NULLS
    (category FOR column_name IN (marital, education, in_default, housing, contact))
GROUP BY column_name, category, y"""

NUMERIC_HISTOGRAM = f"""WITH {VALID_CTE}, {NUMERIC_VALUES_CTE}
SELECT column_name, (floor(value / width) * width)::BIGINT AS bin_start, y, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, y) AS class_share
FROM numbers
JOIN (VALUES ('balance', 250), ('duration', 30), ('campaign', 1)) AS widths(column_name, width)
    USING (column_name)
GROUP BY column_name, bin_start, y"""

EXTREME_CALLS = """
WITH numbers AS (
    SELECT DISTINCT column_name, call_id, column_value
    FROM bank_calls UNPIVOT (column_value FOR column_name IN (balance, duration, campaign))
)
SELECT column_name, 'highest' AS direction,
       row_number() OVER (PARTITION BY column_name ORDER BY column_value DESC, call_id)::INT
           AS list_rank,
       call_id, column_value
FROM numbers QUALIFY list_rank <= 20
UNION ALL
SELECT column_name, 'lowest',
       row_number() OVER (PARTITION BY column_name ORDER BY column_value, call_id)::INT
           AS list_rank,
       call_id, column_value
FROM numbers QUALIFY list_rank <= 20"""
