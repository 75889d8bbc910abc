"""DuckDB SQL equivalents of the splitting and class balancing jobs."""

from propensity.plans.cleaning_sql import CLEAN_CTES

DATA_SPLIT = (
    "if(('0x' || md5('42:' || call_id)[:8])::BIGINT % 10000 < 7000, 'train', 'test')"
)
FOLD = "(('0x' || md5('fold42:' || call_id)[:8])::BIGINT % 5)::INT"

PREPARED_CTES = f"""{CLEAN_CTES},
usable AS (
    SELECT {DATA_SPLIT} AS data_split, * FROM clean
    WHERE y IN ('yes', 'no') AND COLUMNS(*) IS NOT NULL
),
factors AS (
    SELECT data_split, y,
           if(data_split = 'train', max(count(*)) OVER (PARTITION BY data_split) // count(*), 1)
               AS times
    FROM usable GROUP BY data_split, y
),
repeated AS (
    SELECT usable.*, unnest(range(times)) AS repeat_no
    FROM usable JOIN factors USING (data_split, y)
),
prepared AS (SELECT * EXCLUDE (repeat_no) FROM repeated)"""

PREPARE_TRAINING_DATA = f"WITH {PREPARED_CTES} SELECT * FROM prepared"

TRAIN_TEST_SPLIT = f"SELECT call_id, y, {DATA_SPLIT} AS data_split FROM bank_calls"

KFOLD_ASSIGN = f"""WITH {PREPARED_CTES}
SELECT call_id, y, {FOLD} AS fold FROM prepared WHERE data_split = 'train'"""

SPLIT_SIZES = f"""WITH {PREPARED_CTES}
SELECT data_split, y, count(DISTINCT call_id) AS call_count,
       count(*) FILTER (repeat_no = 0) AS rows_before, count(*) AS rows_after
FROM repeated GROUP BY ALL"""

CLASS_DISTRIBUTION = f"""WITH {CLEAN_CTES}
SELECT y, count(*) AS row_count, max(count(*)) OVER () // count(*) AS imbalance_ratio,
       row_number() OVER (ORDER BY count(*) DESC, y NULLS LAST)::INT AS size_rank
FROM clean GROUP BY y"""

CLASS_ROWS = f"WITH {CLEAN_CTES} SELECT * FROM clean WHERE y = 'yes'"

OVERSAMPLE = f"""WITH {CLEAN_CTES},
factors AS (
    SELECT y, max(count(*)) OVER () // count(*) AS times
    FROM clean WHERE y IN ('yes', 'no') GROUP BY y
)
SELECT * EXCLUDE (repeat_no)
FROM (SELECT clean.*, unnest(range(times)) AS repeat_no FROM clean JOIN factors USING (y))"""
