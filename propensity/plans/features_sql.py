"""DuckDB SQL equivalents of the feature encoding jobs."""

from propensity.plans.training_data_sql import PREPARED_CTES

ENCODING_CTES = f"""{PREPARED_CTES},
categories AS (
    SELECT column_name, category, count(*) AS row_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT - 1
               AS category_index,
           count(*) OVER (PARTITION BY column_name) - 1 AS slot_count
    FROM prepared UNPIVOT (category FOR column_name IN (marital, education, housing, contact, y))
    WHERE data_split = 'train'
    GROUP BY column_name, category
),
blocks AS (
    SELECT *, [(slot = category_index)::DOUBLE FOR slot IN range(slot_count)] AS block
    FROM categories
)"""

ONE_HOT_JOINS = """prepared
LEFT JOIN blocks AS m ON m.column_name = 'marital' AND m.category = marital
LEFT JOIN blocks AS e ON e.column_name = 'education' AND e.category = education
LEFT JOIN blocks AS h ON h.column_name = 'housing' AND h.category = housing
LEFT JOIN blocks AS c ON c.column_name = 'contact' AND c.category = contact"""

CATEGORY_INDEX = f"WITH {ENCODING_CTES} SELECT * EXCLUDE (slot_count) FROM categories"

STRING_INDEX = f"""WITH {ENCODING_CTES}
SELECT data_split, call_id,
       m.category_index AS marital_index, e.category_index AS education_index,
       h.category_index AS housing_index, c.category_index AS contact_index,
       balance, duration, campaign, (y = 'yes')::DOUBLE AS label
FROM {ONE_HOT_JOINS}"""

ENCODE_FEATURES = f"""WITH {ENCODING_CTES}
SELECT data_split, call_id, (y = 'yes')::DOUBLE AS label,
       flatten([m.block, e.block, h.block, c.block, [balance, duration, campaign]]) AS features
FROM {ONE_HOT_JOINS}
WHERE m.category_index + e.category_index + h.category_index + c.category_index IS NOT NULL"""

FEATURE_SLOTS = f"""WITH {ENCODING_CTES},
slots AS (
    SELECT column_name, category, category_index
    FROM categories WHERE category_index < slot_count AND column_name <> 'y'
    UNION ALL
    SELECT unnest(['balance', 'duration', 'campaign']), NULL, 0
)
SELECT row_number() OVER (ORDER BY list_position(
           ['marital', 'education', 'housing', 'contact', 'balance', 'duration', 'campaign'],
           column_name), category_index)::INT - 1 AS slot,
       column_name, category
FROM slots"""

UNSEEN_CATEGORIES = f"""WITH {ENCODING_CTES}
SELECT column_name, category, count(*) AS row_count, count(DISTINCT call_id) AS call_count
FROM (SELECT * FROM open_calls UNPIVOT INCLUDE NULLS
          (category FOR column_name IN (marital, education, housing, contact)))
ANTI JOIN categories USING (column_name, category)
GROUP BY ALL"""

FEATURE_SHIFT = """
WITH calls AS (
    SELECT *, false AS is_open FROM bank_calls WHERE balance >= 0
    UNION ALL BY NAME
    SELECT *, true AS is_open FROM open_calls WHERE balance >= 0
),
texts AS (
    SELECT column_name, count(value) FILTER (NOT is_open) AS h, count(value) FILTER (is_open) AS o
    FROM calls UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (marital, education, housing, contact))
    GROUP BY column_name, value
),
numbers AS (
    SELECT column_name, value,
           count(value) FILTER (NOT is_open) AS h, count(value) FILTER (is_open) AS o
    FROM calls UNPIVOT INCLUDE NULLS (value FOR column_name IN (balance, duration, campaign))
    GROUP BY column_name, value
)
SELECT column_name, sum(h)::BIGINT AS history_values, sum(o)::BIGINT AS open_values,
       sum(gap) / 2 AS distance
FROM (SELECT *, abs(h / nullif(sum(h) OVER w, 0) - o / nullif(sum(o) OVER w, 0)) AS gap
      FROM texts WINDOW w AS (PARTITION BY column_name))
GROUP BY column_name
UNION ALL
SELECT column_name, sum(h)::BIGINT, sum(o)::BIGINT, max(gap)
FROM (SELECT *, abs(sum(h) OVER below / nullif(sum(h) OVER w, 0)
                    - sum(o) OVER below / nullif(sum(o) OVER w, 0)) AS gap
      FROM numbers
      WINDOW w AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value))
GROUP BY column_name"""
