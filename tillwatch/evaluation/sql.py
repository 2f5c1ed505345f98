"""DuckDB reference queries for the evaluation jobs, run on the input tables with UTC timestamps."""

from tillwatch.cleaning.sql import kept_rows, labelled

SCORED = f"""(
    SELECT *, last_day(transaction_time::DATE) AS month_end,
        coalesce(transaction_amount, 0) * label AS lost
    FROM {labelled("payment_scores")} WHERE score BETWEEN 0 AND 1)"""

_DATED_SCORES = f"(SELECT * FROM {SCORED} WHERE month_end IS NOT NULL)"
_SCALED_CAPACITY = "ceil(400 * count(*) / 8976)::BIGINT"

THRESHOLD_METRICS_SQL = f"""
SELECT threshold, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, tp, fp, tn, fn, tp + fp AS total_workload,
    saved_money, defrauded_money,
    round_even(100 * saved_money / nullif(defrauded_money, 0), 0)::BIGINT AS saved_money_pct
FROM (
    SELECT threshold,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp,
        count(*) FILTER (score < threshold AND label = 0) AS tn,
        count(*) FILTER (score < threshold AND label = 1) AS fn,
        round_even(coalesce(sum(lost) FILTER (score >= threshold), 0), 0)::BIGINT AS saved_money,
        round_even(coalesce(sum(lost), 0), 0)::BIGINT AS defrauded_money
    FROM (SELECT range / 20 AS threshold FROM range(21)) LEFT JOIN {SCORED} ON true
    GROUP BY threshold
)
"""

CAPACITY_THRESHOLDS_SQL = f"""
WITH teams AS (
    SELECT 'fixed' AS capacity_rule, count(*) AS scored_rows, 400::BIGINT AS capacity FROM {SCORED}
    UNION ALL SELECT 'scaled', count(*), {_SCALED_CAPACITY} FROM {SCORED}
), grid AS (
    SELECT k, (SELECT count(*) FROM {SCORED} WHERE score >= k / 1000) AS n FROM range(501) g(k)
), chosen AS (
    SELECT teams.*, min(n) >= capacity AS over_capacity,
        min(k) FILTER (n <= capacity) AS k, max(n) FILTER (n <= capacity) AS n
    FROM teams, grid GROUP BY capacity_rule, scored_rows, capacity
)
SELECT * EXCLUDE (k, n), CASE WHEN NOT over_capacity THEN k / 1000 END AS threshold,
    CASE WHEN NOT over_capacity THEN n END AS alerts
FROM chosen
"""

FLAGGED_SCORES_SQL = f"""
SELECT *, (fraud_probability >= threshold)::INT AS predicted_class
FROM (
    SELECT score_id, event_id, transaction_amount, label, score AS fraud_probability,
        (SELECT threshold FROM ({CAPACITY_THRESHOLDS_SQL}) WHERE capacity_rule = 'scaled')
            AS threshold
    FROM {SCORED}
)
"""

CALIBRATION_CURVE_SQL = f"""
SELECT greatest(ceil(10 * s) - 1, 0)::INT AS bin, count(*) AS scored_rows,
    avg(s) AS mean_predicted, avg(label) AS fraud_share
FROM (
    SELECT label, coalesce(
        (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0), 0) AS s
    FROM {SCORED}
)
GROUP BY bin
"""

LOG_LOSS_SQL = f"""
SELECT period, count(*) AS scored_rows, sum(label)::BIGINT AS frauds,
    avg(-ln(CASE WHEN label = 1 THEN p ELSE 1 - p END)) AS log_loss
FROM (
    SELECT label, least(greatest(score, pow(2, -52)), 1 - pow(2, -52)) AS p,
        unnest(['all', strftime(month_end, '%Y-%m')]) AS period
    FROM {SCORED}
)
WHERE period IS NOT NULL GROUP BY period
"""

PRECISION_RECALL_SQL = f"""
SELECT DISTINCT abs(score) AS threshold, count(*) OVER w AS total_workload,
    sum(label) OVER w::BIGINT AS tp, sum(label) OVER w / count(*) OVER w AS precision,
    coalesce(sum(label) OVER w / nullif(sum(label) OVER (), 0), 0) AS recall,
    sum(lost) OVER w::DECIMAL(28,2) AS saved_amount
FROM {SCORED} WINDOW w AS (ORDER BY score DESC)
"""

RANKING_QUALITY_SQL = f"""
SELECT count(*) AS scored_rows, count(*) FILTER (label = 1) AS frauds,
    (sum(mean_rank * label) - frauds * (frauds + 1) / 2)
        / nullif(frauds * (scored_rows - frauds), 0) AS roc_auc,
    avg(precision) FILTER (label = 1) AS average_precision
FROM (
    SELECT label, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mean_rank,
        avg(label) OVER (ORDER BY score DESC) AS precision
    FROM {SCORED}
)
"""

SEGMENT_METRICS_SQL = f"""
SELECT * EXCLUDE (saved_amount, missed_amount), coalesce(tp / nullif(frauds, 0), 0) AS recall,
    coalesce(tp / nullif(alerts, 0), 0) AS precision, saved_amount, missed_amount
FROM (
    SELECT coalesce(mcc_industry, 'missing_value') AS mcc_industry,
        coalesce(pos_entry_mode, 'missing_value') AS pos_entry_mode,
        count(*) AS scored_rows, sum(label)::BIGINT AS frauds,
        count(*) FILTER (score >= 0.05) AS alerts,
        count(*) FILTER (score >= 0.05 AND label = 1) AS tp,
        sum(lost * (score >= 0.05)::INT)::DECIMAL(28,2) AS saved_amount,
        sum(lost * (score < 0.05)::INT)::DECIMAL(28,2) AS missed_amount
    FROM {SCORED}
    LEFT JOIN (
        SELECT DISTINCT ON (event_id) event_id, mcc, pos_entry_mode
        FROM card_transactions ORDER BY ingest_seq
    ) USING (event_id)
    LEFT JOIN mcc_industries USING (mcc)
    GROUP BY ALL
)
"""

REVIEW_QUEUE_SQL = f"""
SELECT month_end,
    row_number() OVER (PARTITION BY month_end ORDER BY score DESC, score_id)::INT AS queue_position,
    score_id, event_id, transaction_amount, score
FROM (
    SELECT DISTINCT ON (month_end, event_id) * FROM {_DATED_SCORES}
    WHERE event_id IS NOT NULL ORDER BY score DESC, score_id
)
QUALIFY queue_position <= 400
"""

SAVINGS_BY_RANKING_SQL = f"""
SELECT month_end, ranking, sum(alerted)::BIGINT AS alerts, sum(alerted * label)::BIGINT AS tp,
    sum(alerted * lost)::DECIMAL(28,2) AS saved_amount, sum(lost)::DECIMAL(28,2) AS defrauded_amount
FROM (
    SELECT *, (row_number() OVER (
        PARTITION BY month_end, ranking
        ORDER BY score * IF(ranking = 'score', 1, transaction_amount::DOUBLE) DESC, score_id
    ) <= 400)::INT AS alerted
    FROM (SELECT *, unnest(['score', 'expected_loss']) AS ranking FROM {_DATED_SCORES})
    WHERE transaction_amount > 0
)
GROUP BY ALL
"""

NEXT_MONTH_OUTCOMES_SQL = f"""
WITH months AS (
    SELECT month_end, count(*) AS scored_rows, sum(label)::BIGINT AS frauds,
        {_SCALED_CAPACITY} AS capacity
    FROM {_DATED_SCORES} GROUP BY month_end
), grid AS (
    SELECT month_end, k, count(*) FILTER (score >= k / 1000) AS n
    FROM (SELECT *, unnest(range(501)) AS k FROM {_DATED_SCORES}) GROUP BY ALL
), inherited AS (
    SELECT last_day(month_end + 1) AS month_end, min(k) FILTER (n <= capacity) / 1000 AS threshold
    FROM grid JOIN months USING (month_end) GROUP BY grid.month_end HAVING min(n) < min(capacity)
), outcomes AS (
    SELECT month_end, threshold, sum((score >= threshold)::INT)::BIGINT AS alerts,
        sum((score >= threshold)::INT * label)::BIGINT AS tp,
        sum((score >= threshold)::INT * lost)::DECIMAL(28,2) AS saved_amount
    FROM {_DATED_SCORES} JOIN inherited USING (month_end) GROUP BY ALL
)
SELECT *, alerts <= capacity AS within_capacity FROM months LEFT JOIN outcomes USING (month_end)
"""

CARD_OUTCOMES_SQL = f"""
WITH marked AS (
    SELECT *, EXISTS (
        FROM payment_scores s WHERE s.event_id = c.event_id AND score BETWEEN 0.05 AND 1) AS alert
    FROM {labelled(kept_rows())} c
), placed AS (
    SELECT *, bool_or(alert AND label = 1) OVER (
        PARTITION BY account_number ORDER BY transaction_time, event_id NULLS FIRST, ingest_seq
    ) AS blocked
    FROM marked WHERE alert OR label = 1
)
SELECT account_number, count(*) FILTER (alert) AS alerts, count(*) FILTER (label = 1) AS frauds,
    CASE WHEN bool_or(blocked) THEN 'caught' WHEN frauds = 0 THEN 'false_alarm' ELSE 'missed' END
        AS outcome,
    min(transaction_time) FILTER (blocked) AS blocked_time,
    (epoch_us(blocked_time) - epoch_us(min(transaction_time) FILTER (label = 1))) / 3.6e9
        AS hours_to_detect,
    sum(transaction_amount * label * blocked::INT)::DECIMAL(28,2) AS saved_amount,
    sum(transaction_amount * label * (NOT blocked)::INT)::DECIMAL(28,2) AS lost_amount
FROM placed GROUP BY account_number
"""
