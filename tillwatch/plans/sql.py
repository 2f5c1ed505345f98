"""DuckDB reference query for the reporting workflow, over the input tables."""

from tillwatch.evaluation.sql import CALIBRATION_CURVE_SQL, THRESHOLD_METRICS_SQL
from tillwatch.reports.sql import (
    AVERAGE_MONTH_SQL,
    CLASS_SHARES_SQL,
    MONTHLY_FRAUD_SQL,
    MONTHLY_VOLUME_SQL,
)


def _long_form(
    report_name: str, query: str, item_expr: str, key_cols: str | None
) -> str:
    measure_cols = f"* EXCLUDE ({key_cols})" if key_cols else "*"
    return f"""
    SELECT '{report_name}' AS report, item, measure, figure
    FROM (SELECT {item_expr} AS item, COLUMNS({measure_cols})::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (item))))"""


ALL_REPORTS_SQL = " UNION ALL ".join(
    [
        _long_form(
            "class_balance",
            CLASS_SHARES_SQL,
            "dataset || ':' || label",
            "dataset, label",
        ),
        _long_form(
            "monthly_volume", MONTHLY_VOLUME_SQL, "month_end::TEXT", "month_end"
        ),
        _long_form("monthly_fraud", MONTHLY_FRAUD_SQL, "month_end::TEXT", "month_end"),
        _long_form("monthly_averages", AVERAGE_MONTH_SQL, "'all'", None),
        _long_form("calibration_curve", CALIBRATION_CURVE_SQL, "bin::TEXT", "bin"),
        _long_form(
            "threshold_metrics",
            THRESHOLD_METRICS_SQL,
            "printf('%.2f', threshold)",
            "threshold",
        ),
    ]
)
