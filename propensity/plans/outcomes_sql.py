"""DuckDB SQL equivalent of the outcome merge job."""

LATEST_CTE = """
latest AS (
    SELECT call_id, update_id, decided_at, y FROM outcome_updates WHERE y IN ('yes', 'no')
    QUALIFY row_number() OVER (
        PARTITION BY call_id ORDER BY decided_at DESC NULLS LAST, update_id DESC) = 1
)"""

MERGE_OUTCOMES = f"""WITH {LATEST_CTE}
SELECT DISTINCT b.* REPLACE (coalesce(latest.y, b.y) AS y),
       if(coalesce(latest.y, b.y) IS DISTINCT FROM b.y, 'updated', 'unchanged') AS change_kind
FROM bank_calls AS b LEFT JOIN latest USING (call_id)
UNION ALL BY NAME
SELECT DISTINCT o.*, latest.y, 'inserted' AS change_kind
FROM open_calls AS o JOIN latest USING (call_id)
WHERE call_id NOT IN (SELECT call_id FROM bank_calls)"""

UNUSABLE_UPDATES = """
SELECT DISTINCT if(y IN ('yes', 'no'), 'unknown_call', 'unusable_label') AS reason, *
FROM outcome_updates
WHERE reason = 'unusable_label'
   OR call_id NOT IN (SELECT call_id FROM bank_calls UNION SELECT call_id FROM open_calls)"""
