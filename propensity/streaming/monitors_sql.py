"""DuckDB reference queries for the monitors' output once all input is processed."""

from propensity.plans.cleaning_sql import NUMERIC_VALUES_CTE, VALID_CTE
from propensity.plans.score_log_sql import USABLE_SCORES_CTE

SUMMARY_BY_CLASS = f"""WITH {VALID_CTE}, {NUMERIC_VALUES_CTE}
SELECT y, column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value) AS min_value, max(value) AS max_value
FROM numbers GROUP BY ALL"""

DAILY_CLASSES = f"""WITH {VALID_CTE}
SELECT called_at::DATE AS call_day,
       count(*) FILTER (y = 'yes') AS yes_rows,
       count(*) FILTER (y = 'no') AS no_rows,
       count(*) - yes_rows - no_rows AS other_rows,
       count(*) FILTER (loaded_at::DATE > called_at::DATE) AS late_rows,
       greatest(yes_rows, no_rows) // nullif(least(yes_rows, no_rows), 0) AS imbalance_ratio
FROM valid WHERE called_at IS NOT NULL GROUP BY 1"""

ROLLING_ACCURACY = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, window_start,
       count(*) FILTER (score > 0.5 AND is_yes) AS true_yes,
       count(*) FILTER (score > 0.5 AND NOT is_yes) AS false_yes,
       count(*) FILTER (score <= 0.5 AND NOT is_yes) AS true_no,
       count(*) FILTER (score <= 0.5 AND is_yes) AS false_no,
       avg(is_right::INT) AS accuracy
FROM (SELECT *, scored_at::DATE - unnest(range(7))::INT AS window_start FROM usable)
GROUP BY ALL"""
