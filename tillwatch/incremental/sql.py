"""DuckDB reference queries that compute the stored tables' final state from the input tables."""

from tillwatch.cleaning.sql import LABELLED_PAYMENTS, kept_rows
from tillwatch.features.sql import FEATURE_TABLE_SQL, ORDER
from tillwatch.sources.sql import field, parse_timestamp, split_lines

MERGED_REPORTS_SQL = f"""
WITH lines AS (
    SELECT {field("event_id")} AS event_id, {parse_timestamp(field("reported_time"))} AS reported_time
    FROM {split_lines("report_file_lines")} WHERE len(fields) = len(names)
), offered AS (
    SELECT event_id, min(reported_time) AS offered_time, count(*) AS n FROM lines
    WHERE event_id IS NOT NULL AND reported_time IS NOT NULL GROUP BY event_id
), kept AS (
    SELECT event_id, min(reported_time) AS kept_time FROM fraud_reports
    WHERE event_id IS NOT NULL AND reported_time IS NOT NULL GROUP BY event_id
)
SELECT event_id, least(offered_time, kept_time) AS reported_time, coalesce(n, 0) AS accepted_lines,
    CASE WHEN kept_time IS NULL THEN 'inserted' WHEN offered_time < kept_time THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM kept FULL JOIN offered USING (event_id)
"""

MERGED_PAYMENTS_SQL = """
SELECT * FROM card_transactions
JOIN (
    SELECT min(ingest_seq) AS ingest_seq, count(*) AS copies, max(p.ingest_seq) AS last_seq,
        count(DISTINCT (account_number, merchant_id, mcc, merchant_country, merchant_zip,
            pos_entry_mode, transaction_amount)) > 1 AS conflicting
    FROM card_transactions p GROUP BY transaction_time, event_id
) USING (ingest_seq)
"""

RELABELLED_PAYMENTS_SQL = f"""
SELECT ingest_seq, event_id, transaction_amount, reported_time, label,
    IF(label = 1, ceil(transaction_amount), 1)::BIGINT AS sample_weight
FROM {LABELLED_PAYMENTS} WHERE transaction_amount > 0
"""

REFRESHED_FEATURES_SQL = f"""
WITH deliveries AS (
    SELECT ingest_seq,
        IF(row_number() OVER (ORDER BY ingest_seq DESC) <= ceil(count(*) OVER () / 13), 2, 1)
            AS delivery
    FROM card_transactions
), revisions AS (
    SELECT ingest_seq, delivery,
        delivery = 1 AND bool_or(delivery = 2) OVER (PARTITION BY account_number {ORDER})
            AS account_revised
    FROM {kept_rows()} JOIN deliveries USING (ingest_seq)
)
SELECT * FROM ({FEATURE_TABLE_SQL}) JOIN revisions USING (ingest_seq)
"""
