"""DuckDB reference queries for the call streams' output once all input is processed."""

from propensity.plans.cleaning_sql import CLEAN_CTES
from propensity.plans.exports_sql import LOADED_CTES

DELIVERED_CALLS = f"WITH {LOADED_CTES} SELECT * FROM delivered"

DISTINCT_CALLS = "SELECT DISTINCT * FROM open_calls"

OUTLIER_SCREEN = f"""WITH {CLEAN_CTES}
SELECT call_id,
       if(balance BETWEEN b.lower_fence AND b.upper_fence, 0, 1) AS balance_out,
       if(duration BETWEEN d.lower_fence AND d.upper_fence, 0, 1) AS duration_out,
       if(campaign BETWEEN c.lower_fence AND c.upper_fence, 0, 1) AS campaign_out,
       CASE WHEN balance IS NULL OR balance < 0 THEN 'invalid'
            WHEN balance_out + duration_out + campaign_out > 0 THEN 'outlier'
            ELSE 'clean' END AS verdict
FROM open_calls
JOIN fences AS b ON b.column_name = 'balance'
JOIN fences AS d ON d.column_name = 'duration'
JOIN fences AS c ON c.column_name = 'campaign'"""
