"""DuckDB reference SQL for the streams' final output, over the input tables. Times are in UTC."""

from tillwatch.cleaning.sql import LABELLED_PAYMENTS
from tillwatch.features.sql import DATED_PAYMENTS, PRICED_PAYMENTS, span_aggregates

CONFIRMED_FRAUDS_SQL = """
SELECT ingest_seq, reported_time, event_id, account_number, merchant_id, transaction_amount,
    (epoch_us(reported_time) - epoch_us(transaction_time)) / 3.6e9 AS delay_hours
FROM card_transactions
JOIN (SELECT DISTINCT * FROM fraud_reports WHERE reported_time IS NOT NULL) USING (event_id)
"""

SPEND_ON_ARRIVAL_SQL = f"""
SELECT p.ingest_seq, account_number,
    {span_aggregates("q.transaction_time", "q.transaction_amount", "p.transaction_time")}
FROM {PRICED_PAYMENTS} p JOIN {PRICED_PAYMENTS} q USING (account_number)
WHERE q.ingest_seq <= p.ingest_seq AND q.transaction_time <= p.transaction_time
GROUP BY ALL
"""

ACCOUNT_PROFILES_SQL = f"""
SELECT account_number, count(*) AS payments, sum(transaction_amount)::DECIMAL(28,2) AS total_amount,
    avg(transaction_amount) AS mean_amount, stddev_samp(transaction_amount) AS std_amount,
    min(transaction_time) AS first_time, max(transaction_time) AS last_time,
    (epoch_us(last_time) - epoch_us(first_time)) / 3.6e9 / nullif(payments - 1, 0) AS mean_gap_hours
FROM {PRICED_PAYMENTS} GROUP BY account_number
"""

PAYMENT_BURSTS_SQL = f"""
SELECT account_number, min(transaction_time) AS first_time, max(transaction_time) AS last_time,
    count(*) AS payments, count(DISTINCT merchant_id) AS merchants,
    coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS total_amount
FROM (
    SELECT *, count(*) FILTER (transaction_time > previous + INTERVAL 1 HOUR)
        OVER (PARTITION BY account_number ORDER BY transaction_time) AS run
    FROM (
        SELECT *, lag(transaction_time) OVER (PARTITION BY account_number ORDER BY transaction_time)
            AS previous
        FROM {DATED_PAYMENTS}
    )
)
GROUP BY account_number, run HAVING payments >= 3
"""

CURRENT_MERCHANT_RISK_SQL = f"""
SELECT merchant_id, sum(label)::BIGINT AS merchant_fraud_transactions_count,
    count(*) AS merchant_transaction_count, avg(label) AS merchant_risk_score
FROM {LABELLED_PAYMENTS} WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

DAILY_VOLUME_SQL = """
SELECT transaction_time::DATE AS transaction_date,
    coalesce(mcc_industry, 'missing_value') AS mcc_industry, count(*) AS payments,
    coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS total_amount,
    max(transaction_amount) AS max_amount
FROM card_transactions LEFT JOIN mcc_industries USING (mcc)
WHERE transaction_time IS NOT NULL GROUP BY ALL
"""

NUMBERED_ALERTS_SQL = """
SELECT *, IF(alert_no <= 400, 'review', 'overflow') AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY score_id) AS alert_no
    FROM (
        SELECT DISTINCT ON (event_id)
            score_id, event_id, score, last_day(transaction_time::DATE) AS month_end
        FROM payment_scores
        WHERE event_id IS NOT NULL AND transaction_time IS NOT NULL AND score BETWEEN 0.05 AND 1
        ORDER BY score_id
    )
)
"""
