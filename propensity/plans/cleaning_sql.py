"""DuckDB reference queries for the cleaning jobs."""

VALID_CTE = "valid AS (SELECT * FROM bank_calls WHERE balance >= 0)"

# The following CTEs require a relation named valid.
NUMERIC_VALUES_CTE = """
numbers AS (
    SELECT * FROM valid
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (balance, duration, campaign))
)"""

FENCE_AGGREGATES = """
    count(value) AS value_count,
    quantile_disc(value, 0.25)::DOUBLE AS q1,
    quantile_disc(value, 0.75)::DOUBLE AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence"""

OUTLIER_REMOVAL_CTES = f"""{NUMERIC_VALUES_CTE},
fences AS (
    SELECT column_name, {FENCE_AGGREGATES}
    FROM (VALUES ('balance'), ('duration'), ('campaign')) AS names(column_name)
    LEFT JOIN numbers USING (column_name)
    GROUP BY column_name
),
flagged AS (
    SELECT valid.*,
           if(balance BETWEEN b.lower_fence AND b.upper_fence, 0, 1) AS balance_out,
           if(duration BETWEEN d.lower_fence AND d.upper_fence, 0, 1) AS duration_out,
           if(campaign BETWEEN c.lower_fence AND c.upper_fence, 0, 1) AS campaign_out,
           balance_out + duration_out + campaign_out AS outliers
    FROM valid
    JOIN fences AS b ON b.column_name = 'balance'
    JOIN fences AS d ON d.column_name = 'duration'
    JOIN fences AS c ON c.column_name = 'campaign'
),
clean AS (
    SELECT call_id, marital, education, housing, balance, contact, duration, campaign, y
    FROM flagged WHERE outliers = 0
)"""

CLEAN_CTES = f"{VALID_CTE}, {OUTLIER_REMOVAL_CTES}"

IQR_FENCES = f"WITH {CLEAN_CTES} SELECT * FROM fences"

OUTLIER_FLAGS = f"""WITH {CLEAN_CTES}
SELECT call_id, balance, duration, campaign, balance_out, duration_out, campaign_out, outliers
FROM flagged"""

REMOVE_OUTLIERS = f"WITH {CLEAN_CTES} SELECT * FROM clean"

ROW_LOSS = f"""WITH {CLEAN_CTES}
SELECT count(*) AS valid_rows,
       count(*) FILTER (outliers = 0) AS clean_rows,
       round_even(10000 * (valid_rows - clean_rows) / nullif(valid_rows, 0), 0) / 10000
           AS lost_share
FROM flagged"""

CLEAN_SUMMARY = f"""WITH {CLEAN_CTES}
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value
FROM fences
LEFT JOIN (SELECT * FROM clean UNPIVOT (value FOR column_name IN (balance, duration, campaign)))
    USING (column_name)
GROUP BY column_name"""

CLEANING_FUNNEL = f"""WITH {CLEAN_CTES},
calls AS (
    SELECT *, true AS is_valid FROM flagged
    UNION ALL BY NAME
    SELECT *, false AS is_valid FROM bank_calls WHERE balance IS NULL OR balance < 0
)
SELECT area, if(y IN ('yes', 'no'), y, 'other') AS outcome,
       count(*) AS loaded_rows,
       count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (calls.balance_out = 1) AS balance_out,
       count(*) FILTER (calls.duration_out = 1) AS duration_out,
       count(*) FILTER (calls.campaign_out = 1) AS campaign_out,
       count(*) FILTER (outliers = 0) AS clean_rows
FROM calls LEFT JOIN branches USING (branch_id)
GROUP BY ALL"""

BRANCH_FENCES = f"""WITH {VALID_CTE}, {NUMERIC_VALUES_CTE},
fences AS (SELECT branch_id, column_name, {FENCE_AGGREGATES} FROM numbers GROUP BY 1, 2)
SELECT f.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_count
FROM fences AS f
JOIN numbers AS n
    ON n.column_name = f.column_name AND n.branch_id IS NOT DISTINCT FROM f.branch_id
GROUP BY ALL"""

MONTHLY_FENCES = f"""WITH {VALID_CTE}, {NUMERIC_VALUES_CTE},
months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month FROM valid)
SELECT load_month, column_name, {FENCE_AGGREGATES}
FROM months JOIN numbers ON date_trunc('month', loaded_at) <= load_month
GROUP BY 1, 2"""
