"""DuckDB reference queries for the CSV jobs, run on the input tables with UTC timestamps."""

from tillwatch.sources.schemas import DELIVERED_PAYMENTS

_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)"


def split_lines(table: str) -> str:
    """Build a subquery of the data lines in `table`, with parsed `fields` and header `names`."""
    return rf"""(
    SELECT * FROM (
        SELECT *, first_value(fields) OVER file AS names, row_number() OVER file AS place
        FROM (
            SELECT file_name, line_no,
                regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS content,
                CASE WHEN regexp_full_match(content || ',', '(?:{_FIELD},)*') THEN [
                    IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                    FOR f IN regexp_extract_all(content || ',', '({_FIELD}),', 1)
                ] END AS fields
            FROM {table}
        ) WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    ) WHERE place > 1 AND content != '')"""


def field(name: str) -> str:
    """Build an expression for CSV column `name` in a `split_lines` row, or null if empty."""
    return f"nullif(fields[list_position(names, '{name}')], '')"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses `expr` in the accepted timestamp format, or null if invalid."""
    return f"IF(regexp_full_match({expr}, '{_TIME}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


PARSED_PAYMENT_LINES_SQL = rf"""
WITH texts AS (
    SELECT file_name, line_no, coalesce(len(fields) = len(names), false) AS well_shaped,
        {", ".join(f"{field(name)} AS {name}" for name in DELIVERED_PAYMENTS.names)}
    FROM {split_lines("transaction_file_lines")}
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN transaction_time IS NOT NULL AND {parse_timestamp("transaction_time")} IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(transaction_amount, '-?\d{{1,16}}(\.\d\d?)?') THEN 'bad_amount'
        ELSE 'ok' END AS status
    FROM texts
)
SELECT * FROM (SELECT file_name, line_no, status FROM judged)
LEFT JOIN (
    SELECT * EXCLUDE (well_shaped, status) REPLACE (
        {parse_timestamp("transaction_time")} AS transaction_time,
        try_cast(transaction_amount AS DECIMAL(18,2)) AS transaction_amount)
    FROM judged WHERE status = 'ok'
) USING (file_name, line_no)
"""

INDEXED_PAYMENTS_SQL = """
SELECT row_number() OVER (ORDER BY transaction_time, event_id NULLS FIRST, ingest_seq) - 1
    AS row_index, *
FROM card_transactions
"""
