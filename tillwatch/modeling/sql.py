"""DuckDB reference queries for the encoding, weighting and drift jobs, over the input tables."""

from tillwatch.cleaning.sql import LABELLED_PAYMENTS
from tillwatch.features.sql import FEATURE_TABLE_SQL
from tillwatch.modeling.forest import NUMERIC_PREDICTORS


def _indicator_positions(fit_condition: str, min_rank: int) -> str:
    return f"""
    WITH payments AS (
        SELECT *, coalesce({fit_condition}, false) AS in_fit
        FROM card_transactions LEFT JOIN mcc_industries USING (mcc)
    ), cells AS (
        SELECT ingest_seq, in_fit, c, coalesce(value, 'missing_value') AS level
        FROM (
            SELECT *, unnest([1, 2, 3, 4]) AS c,
                unnest([mcc, merchant_country, pos_entry_mode, mcc_industry]) AS value
            FROM payments
        )
    ), indicators AS (
        SELECT c, level, (row_number() OVER (ORDER BY c, level) - 1)::INT AS place
        FROM (
            SELECT DISTINCT c, level FROM cells WHERE in_fit
            QUALIFY dense_rank() OVER (PARTITION BY c ORDER BY level) >= {min_rank}
        )
    )
    SELECT ingest_seq, in_fit,
        max(place) FILTER (c = 1) AS mcc_position, max(place) FILTER (c = 2) AS country_position,
        max(place) FILTER (c = 3) AS entry_mode_position,
        max(place) FILTER (c = 4) AS industry_position,
        (SELECT count(*)::INT FROM indicators) AS width
    FROM cells LEFT JOIN indicators USING (c, level)
    GROUP BY ingest_seq, in_fit"""


POSITIONS_WITHOUT_FIRST_SQL = (
    f"SELECT * EXCLUDE (in_fit) FROM ({_indicator_positions('true', 2)})"
)

POSITIONS_OF_EARLIER_LEVELS_SQL = _indicator_positions(
    "transaction_time < date_trunc('month', max(transaction_time) OVER ())", 1
)

TRAINING_WEIGHTS_SQL = f"""
SELECT *, sample_weight * class_weight AS training_weight
FROM (
    SELECT ingest_seq, label, IF(label = 1, ceil(transaction_amount), 1)::BIGINT AS sample_weight,
        count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS class_weight
    FROM {LABELLED_PAYMENTS} WHERE transaction_amount > 0
)
"""

PREDICTOR_DRIFT_SQL = f"""
WITH numbers AS MATERIALIZED (
    SELECT last_day(transaction_date) AS month_end, unnest({list(NUMERIC_PREDICTORS)}) AS predictor,
        unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_PREDICTORS)}]) AS value
    FROM ({FEATURE_TABLE_SQL})
), marked AS (
    SELECT *, month_end < max(month_end) OVER () AS in_baseline FROM numbers
), deciles AS (
    SELECT predictor, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT predictor, list(value ORDER BY value) AS sorted
        FROM marked WHERE in_baseline GROUP BY ALL)
), binned AS (
    SELECT *, len([edge FOR edge IN edges IF value - edge > 1e-7]) AS bin
    FROM marked JOIN deciles USING (predictor)
), expected AS (
    SELECT predictor, b, greatest(avg((bin = b)::INT), 0.0001) AS q
    FROM binned, range(10) bins(b) WHERE in_baseline GROUP BY ALL
), observed AS (
    SELECT predictor, month_end, b, count(*) AS payments, greatest(avg((bin = b)::INT), 0.0001) AS p
    FROM binned, range(10) bins(b) GROUP BY ALL
)
SELECT predictor, month_end, payments, sum((p - q) * ln(p / q)) AS psi
FROM observed JOIN expected USING (predictor, b) GROUP BY ALL
"""
