"""DuckDB SQL equivalents of the score log jobs."""

USABLE_SCORES_CTE = """
usable AS (
    SELECT *, y = 'yes' AS is_yes, (score > 0.5) = (y = 'yes') AS is_right
    FROM score_log WHERE y IN ('yes', 'no') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)"""

# Rank-sum (Mann-Whitney U) form of the AUC. MID_RANK requires a window g partitioned by group
# and ordered by score.
MID_RANK = "(rank() OVER g + count(*) OVER g) / 2 AS mid_rank"
YES_ROWS = "count(*) FILTER (is_yes)"
NO_ROWS = "count(*) FILTER (NOT is_yes)"
AUC = f"""(sum(mid_rank) FILTER (is_yes) - {YES_ROWS} * ({YES_ROWS} + 1) / 2)
    / nullif({YES_ROWS} * {NO_ROWS}, 0)"""

ROC_AUC = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, {YES_ROWS} AS yes_rows, {NO_ROWS} AS no_rows, {AUC} AS auc
FROM (SELECT *, {MID_RANK} FROM usable WINDOW g AS (PARTITION BY model_name ORDER BY score))
GROUP BY model_name"""

ACCURACY = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, count(*) AS row_count, count(*) FILTER (is_right) AS right_rows,
       right_rows / row_count AS accuracy,
       greatest({YES_ROWS}, {NO_ROWS}) / row_count AS majority_share
FROM usable GROUP BY model_name"""

ROC_CURVE = f"""WITH {USABLE_SCORES_CTE},
counts AS (
    SELECT model_name, score, {YES_ROWS} AS yes_rows, {NO_ROWS} AS no_rows FROM usable GROUP BY ALL
),
totals AS (
    SELECT model_name, sum(yes_rows) AS all_yes, sum(no_rows) AS all_no
    FROM counts GROUP BY model_name HAVING all_yes > 0 AND all_no > 0
)
SELECT model_name, row_number() OVER down AS point_no, score AS threshold,
       sum(no_rows) OVER down / all_no AS fpr, sum(yes_rows) OVER down / all_yes AS tpr
FROM counts JOIN totals USING (model_name)
WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL
SELECT model_name, 0, NULL, 0, 0 FROM totals"""

SCORECARD = f"""WITH {USABLE_SCORES_CTE},
splits AS (
    SELECT model_name, data_split, count(*) AS n, {AUC} AS auc, avg(is_right::INT) AS accuracy
    FROM (SELECT *, {MID_RANK} FROM usable WHERE data_split IN ('train', 'test')
          WINDOW g AS (PARTITION BY model_name, data_split ORDER BY score))
    GROUP BY ALL
)
SELECT model_name, coalesce(train.n, 0) AS train_rows, coalesce(test.n, 0) AS test_rows,
       train.auc AS train_auc, test.auc AS test_auc,
       train.accuracy AS train_accuracy, test.accuracy AS test_accuracy
FROM (SELECT * FROM splits WHERE data_split = 'train') AS train
FULL JOIN (SELECT * FROM splits WHERE data_split = 'test') AS test USING (model_name)"""

CONFUSION_BY_CONTACT = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, contact, (score > 0.5)::DOUBLE AS prediction, is_yes::DOUBLE AS label, y,
       count(*) AS row_count
FROM usable WHERE data_split = 'test' GROUP BY ALL"""

CONFUSION_BY_CAMPAIGN = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, campaign, (score > 0.5)::DOUBLE AS prediction, is_yes::DOUBLE AS label,
       count(*) AS row_count
FROM usable WHERE data_split = 'test' GROUP BY ALL"""

BRANCH_SCORECARD = f"""WITH {USABLE_SCORES_CTE},
placed AS (
    SELECT *, {MID_RANK}
    FROM usable LEFT JOIN (SELECT DISTINCT call_id, branch_id FROM bank_calls) USING (call_id)
    WINDOW g AS (PARTITION BY model_name, branch_id ORDER BY score)
)
SELECT model_name, branch_id, branch_name, count(*) AS row_count, {YES_ROWS} AS yes_rows,
       {AUC} AS auc, avg(is_right::INT) AS accuracy
FROM placed LEFT JOIN branches USING (branch_id)
GROUP BY ALL"""

BEST_THRESHOLD = f"""WITH {USABLE_SCORES_CTE},
curve AS (
    SELECT model_name, score AS threshold,
           sum({YES_ROWS}) OVER down AS hits, sum({YES_ROWS}) OVER whole AS all_yes,
           sum({NO_ROWS}) OVER down AS misses, sum({NO_ROWS}) OVER whole AS all_no
    FROM usable WHERE data_split = 'train' GROUP BY model_name, score
    WINDOW whole AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
),
best AS (
    SELECT model_name, threshold, hits / all_yes AS train_tpr, misses / all_no AS train_fpr
    FROM curve WHERE all_yes > 0 AND all_no > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY hits * all_no - misses * all_yes DESC, threshold DESC) = 1
)
SELECT best.*,
       avg((score >= threshold)::INT) FILTER (data_split = 'test' AND is_yes) AS test_tpr,
       avg((score >= threshold)::INT) FILTER (data_split = 'test' AND NOT is_yes) AS test_fpr
FROM best JOIN usable USING (model_name)
GROUP BY ALL"""

GAINS_BY_DECILE = f"""WITH {USABLE_SCORES_CTE},
ranked AS (
    SELECT *, ceil(10 * row_number() OVER (PARTITION BY model_name ORDER BY score DESC, score_id)
                   / count(*) OVER (PARTITION BY model_name))::INT AS decile
    FROM usable
),
deciles AS (
    SELECT model_name, decile, count(*) AS row_count, {YES_ROWS} AS yes_rows,
           min(score) AS min_score
    FROM ranked GROUP BY ALL
)
SELECT *,
       sum(yes_rows) OVER (whole ORDER BY decile) / nullif(sum(yes_rows) OVER whole, 0)
           AS captured_share,
       yes_rows / row_count * sum(row_count) OVER whole / nullif(sum(yes_rows) OVER whole, 0)
           AS lift
FROM deciles WINDOW whole AS (PARTITION BY model_name)"""

SCORE_CALIBRATION = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, least(floor(10 * score), 9)::INT AS band, count(*) AS row_count,
       avg(score) AS mean_score, avg(is_yes::INT) AS yes_share
FROM usable GROUP BY ALL"""

SCORE_QUARTILES = f"""WITH {USABLE_SCORES_CTE}
SELECT model_name, y, count(*) AS row_count, min(score) AS min_score,
       quantile_disc(score, 0.25) AS q1, quantile_disc(score, 0.5) AS q2,
       quantile_disc(score, 0.75) AS q3, max(score) AS max_score
FROM usable GROUP BY ALL"""

PAIRED_MODEL_COMPARISON = f"""WITH {USABLE_SCORES_CTE},
latest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY model_name, call_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_calls,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.call_id = b.call_id AND a.model_name < b.model_name
GROUP BY ALL"""
