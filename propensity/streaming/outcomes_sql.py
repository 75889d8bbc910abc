"""DuckDB reference queries for the outcome streams' output once all input is processed."""

from propensity.plans.outcomes_sql import LATEST_CTE

LATEST_OUTCOME = f"WITH {LATEST_CTE} SELECT * FROM latest"

OUTCOME_MATCH = """
SELECT DISTINCT update_id, call_id, called_at, decided_at, marital, education, housing, balance,
                contact, duration, campaign, y
FROM open_calls JOIN outcome_updates USING (call_id)
WHERE y IN ('yes', 'no') AND decided_at BETWEEN called_at AND called_at + INTERVAL 720 HOURS"""
