"""DuckDB reference queries for the exact reports, run on the input tables with UTC timestamps."""

from tillwatch.cleaning.sql import LABELLED_PAYMENTS, kept_rows, labelled
from tillwatch.evaluation.sql import SCORED
from tillwatch.features.sql import local_times

_MONTH = "last_day(transaction_time::DATE) AS month_end"
_CLEAN = f"(SELECT *, {_MONTH} FROM {labelled(kept_rows())})"
_FRAUDS = f"""(
    SELECT *, min(month_end) OVER (PARTITION BY account_number) AS first_month
    FROM {_CLEAN} WHERE label = 1)"""

_FRAUD_SUMMARY = """
    count(*) AS payments, sum(label)::BIGINT AS frauds, avg(label) AS fraud_rate,
    coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS total_amount,
    coalesce(sum(transaction_amount) FILTER (label = 1), 0)::DECIMAL(28,2) AS fraud_amount"""


def _join_month_calendar(subquery: str) -> str:
    return f"""(
        SELECT DISTINCT last_day(day::DATE) AS month_end FROM (
            SELECT unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 DAY)) AS day
            FROM {subquery})
    ) LEFT JOIN {subquery} USING (month_end)"""


CLASS_SHARES_SQL = f"""
SELECT dataset, label, count(*) AS payments,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS class_share
FROM (SELECT 'clean' AS dataset, label FROM {_CLEAN} UNION ALL SELECT 'scored', label FROM {SCORED})
GROUP BY dataset, label
"""

MONTHLY_VOLUME_SQL = f"""
SELECT month_end, count(ingest_seq) AS transaction_count
FROM {_join_month_calendar(_CLEAN)} GROUP BY month_end
"""

MONTHLY_FRAUD_SQL = f"""
SELECT month_end, count(ingest_seq) AS frauds, count(DISTINCT account_number) AS defrauded_accounts,
    count(DISTINCT account_number) FILTER (first_month = month_end) AS first_time_accounts,
    coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS fraud_amount
FROM {_join_month_calendar(_FRAUDS)} GROUP BY month_end
"""

AVERAGE_MONTH_SQL = f"""
SELECT (SELECT round_even(avg(transaction_count), 0)::BIGINT FROM ({MONTHLY_VOLUME_SQL}))
        AS avg_transactions,
    round_even(avg(frauds), 0)::BIGINT AS avg_frauds,
    round_even(avg(fraud_amount), 0)::BIGINT AS avg_fraud_amount
FROM ({MONTHLY_FRAUD_SQL})
"""

FRAUD_CUBE_SQL = f"""
SELECT grouping(industry, country, mode)::INT AS rolled_up,
    coalesce(industry, '(all)') AS mcc_industry, coalesce(country, '(all)') AS alpha_two,
    coalesce(mode, '(all)') AS pos_entry_mode, {_FRAUD_SUMMARY}
FROM (
    SELECT label, transaction_amount, coalesce(mcc_industry, 'missing_value') AS industry,
        coalesce(alpha_two, 'missing_value') AS country,
        coalesce(pos_entry_mode, 'missing_value') AS mode
    FROM {LABELLED_PAYMENTS}
    LEFT JOIN mcc_industries USING (mcc) LEFT JOIN country_codes USING (merchant_country)
)
GROUP BY CUBE (industry, country, mode) HAVING count(*) > 0
"""

FRAUD_BY_HOUR_SQL = f"""
SELECT (isodow(localized_transaction_time) - 1)::INT AS local_weekday, local_hour, {_FRAUD_SUMMARY}
FROM {LABELLED_PAYMENTS} JOIN ({local_times("card_transactions")}) USING (ingest_seq)
WHERE transaction_time IS NOT NULL
GROUP BY ALL
"""

REPORT_DELAY_SQL = f"""
SELECT month_end, count(*) AS frauds, avg(delay) AS mean_days, median(delay::DOUBLE) AS median_days,
    max(delay)::INT AS max_days, count(*) FILTER (delay <= 1) AS known_in_1d,
    count(*) FILTER (delay <= 7) AS known_in_7d, count(*) FILTER (delay <= 30) AS known_in_30d
FROM (
    SELECT {_MONTH}, reported_time::DATE - transaction_time::DATE AS delay
    FROM {LABELLED_PAYMENTS} WHERE label = 1 AND transaction_time IS NOT NULL
)
GROUP BY month_end
"""

CATEGORY_DRIFT_SQL = f"""
WITH shares AS (
    SELECT feature, label, month_end, value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY feature, label, month_end) AS share
    FROM (
        SELECT label, {_MONTH}, unnest(['mcc', 'merchant_country', 'pos_entry_mode']) AS feature,
            unnest([mcc, merchant_country, pos_entry_mode]) AS value
        FROM {LABELLED_PAYMENTS} WHERE transaction_time IS NOT NULL
    )
    GROUP BY feature, label, month_end, value
), shifted AS (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM shares)
SELECT s.feature, s.label, s.month_end, sum(s.n)::BIGINT AS payments,
    sum(greatest(s.share - coalesce(b.share, 0), 0)) AS drift,
    count(*) FILTER (b.share IS NULL) AS new_values
FROM (SELECT * FROM shares SEMI JOIN shifted USING (feature, label, month_end)) s
LEFT JOIN shifted b ON s.feature = b.feature AND s.label = b.label AND s.month_end = b.month_end
    AND s.value IS NOT DISTINCT FROM b.value
GROUP BY ALL
"""
