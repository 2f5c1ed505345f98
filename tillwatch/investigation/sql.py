"""DuckDB reference queries that compute the investigation jobs' output from the input tables."""

from tillwatch.cleaning.sql import LABELLED_PAYMENTS
from tillwatch.features.sql import ORDER

_LINKED_PAYMENTS = f"""(
    SELECT * FROM {LABELLED_PAYMENTS}
    WHERE account_number IS NOT NULL AND merchant_id IS NOT NULL)"""

WATCH_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY merchant_risk_score DESC, frauds DESC, merchant_id)::INT
    AS risk_rank, *
FROM (
    SELECT merchant_id, count(*) AS payments, sum(label)::BIGINT AS frauds,
        count(DISTINCT account_number) FILTER (label = 1) AS defrauded_accounts,
        coalesce(sum(transaction_amount) FILTER (label = 1), 0)::DECIMAL(28,2) AS fraud_amount,
        frauds / payments AS merchant_risk_score
    FROM {LABELLED_PAYMENTS} WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id HAVING payments >= 20 AND frauds >= 1
)
QUALIFY risk_rank <= 100
"""

AMOUNT_OUTLIERS_SQL = f"""
SELECT ingest_seq, account_number, transaction_amount, count(*) OVER w AS earlier_payments,
    avg(transaction_amount) OVER w AS earlier_mean,
    stddev_samp(transaction_amount) OVER w AS earlier_std, label
FROM {LABELLED_PAYMENTS}
WHERE account_number IS NOT NULL AND transaction_time IS NOT NULL AND transaction_amount > 0
WINDOW w AS (PARTITION BY account_number {ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_payments >= 10 AND transaction_amount - earlier_mean > 3 * earlier_std + 1e-9
"""

COMPROMISE_POINTS_SQL = f"""
SELECT merchant_id,
    count(DISTINCT account_number) FILTER (
        transaction_time < first_fraud AND transaction_time >= first_fraud - INTERVAL 720 HOUR
    ) AS victims,
    count(DISTINCT account_number) AS accounts, victims / accounts AS victim_share
FROM (
    SELECT *, min(transaction_time) FILTER (label = 1) OVER (PARTITION BY account_number)
        AS first_fraud
    FROM {_LINKED_PAYMENTS} WHERE transaction_time IS NOT NULL
)
GROUP BY merchant_id HAVING victims >= 2
"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE frauds AS (SELECT * FROM {_LINKED_PAYMENTS} WHERE label = 1),
pairs AS (
    SELECT DISTINCT a.account_number AS one, b.account_number AS other
    FROM frauds a JOIN frauds b USING (merchant_id)
), reach(account_number, origin) AS (
    SELECT one, one FROM pairs
    UNION
    SELECT other, origin FROM reach JOIN pairs ON one = account_number WHERE origin < other
), members AS (SELECT account_number, min(origin) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT account_number) AS ring_accounts,
        count(DISTINCT merchant_id) AS ring_merchants, count(*) AS ring_frauds,
        coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS ring_amount
    FROM frauds JOIN members USING (account_number) GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
"""

EXPOSURE_SQL = f"""
WITH RECURSIVE links AS (
    SELECT ['account', account_number] AS account, ['merchant', merchant_id] AS merchant,
        max(label) AS label
    FROM {_LINKED_PAYMENTS} GROUP BY ALL
), edges AS (
    SELECT account AS node, merchant AS neighbour, label FROM links
    UNION ALL SELECT merchant, account, 0 FROM links
), nodes AS (
    SELECT node, count(*) AS neighbours,
        coalesce(max(label) / nullif(sum(max(label)) OVER (), 0), 0) AS start
    FROM edges GROUP BY node
), spread(step, node, neighbours, exposure) AS (
    SELECT 0, node, neighbours, start FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.neighbours, 0.15 * n.start + 0.85 * sum(s.exposure / s.neighbours)
    FROM spread s JOIN edges e ON e.node = s.node JOIN nodes n ON n.node = e.neighbour
    WHERE step < 10 GROUP BY step, n.node, n.neighbours, n.start
)
SELECT node[1] AS node_type, node[2] AS node_id, neighbours, exposure FROM spread WHERE step = 10
"""
