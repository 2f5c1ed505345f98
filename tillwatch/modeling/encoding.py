"""One-hot encoding with a lookup table of levels, which scales to high-cardinality dirty data."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.codes import MISSING_CATEGORY, fill_missing_category
from tillwatch.operators.joins import attach
from tillwatch.operators.ranking import sorted_with_index
from tillwatch.sources.csv_files import as_run
from tillwatch.sources.schemas import quoted
from tillwatch.sources.scratch import materialize

# Maps each categorical column, in encoding order, to its indicator position column.
POSITION_COLUMNS = {
    "mcc": "mcc_position",
    "merchant_country": "country_position",
    "pos_entry_mode": "entry_mode_position",
    "mcc_industry": "industry_position",
}
CATEGORY_COLUMNS = tuple(POSITION_COLUMNS)

# Spark's CSV reader rejects files with many more columns than this.
MAX_INDICATOR_COLUMNS = 20_000


def fit_levels(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, drop_first: bool = False
) -> DataFrame:
    """Return one row per indicator: zero-based `position`, `category`, `level` and `indicator`.

    Indicators are sorted by column, then by level in byte order. Nulls become 'missing_value'.
    `drop_first` drops each column's first level, which is implied by the others.
    """
    levels = (
        df.select(
            F.posexplode(F.array(*map(fill_missing_category, columns))).alias(
                "column_no", "level"
            )
        )
        .distinct()
        .withColumn("category", F.lit(list(columns))[F.col("column_no")])
    )
    if drop_first:
        # Both sides of the join would otherwise scan all of `df`.
        levels = materialize(levels)
        first_levels = levels.groupBy("column_no").agg(F.min("level").alias("level"))
        levels = levels.join(first_levels, ["column_no", "level"], "left_anti")
    return sorted_with_index(levels, ["column_no", "level"], "position").selectExpr(
        "int(position) AS position",
        "category",
        "level",
        "category || '_' || level AS indicator",
    )


def add_positions(
    df: DataFrame,
    levels: DataFrame,
    position_columns: Mapping[str, str] = POSITION_COLUMNS,
) -> DataFrame:
    """Add the sparse encoding: each column's active indicator position, and the total `width`.

    The position is null for values without an indicator. All other columns pass through unchanged.
    """
    for column, position_col in position_columns.items():
        positions = levels.filter(F.col("category") == column).select(
            "level", "position"
        )
        keyed_df = df.withColumn("_level", fill_missing_category(column))
        df = attach(keyed_df, positions.toDF("_level", position_col), ["_level"]).drop(
            "_level"
        )
    return df.withColumn("width", F.lit(levels.count()))


def to_indicator_columns(
    df: DataFrame,
    levels: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    packed: bool = False,
) -> DataFrame:
    """Apply the dense encoding: replace `columns` with one named 0/1 column per indicator.

    With `packed`, each category's indicators form one comma-separated string for `write_csv`.
    """
    selected_levels = levels.filter(F.col("category").isin(*columns)).orderBy(
        "position"
    )
    indicators = selected_levels.take(MAX_INDICATOR_COLUMNS + 1)
    if len(indicators) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"Over {MAX_INDICATOR_COLUMNS} indicators; use add_positions instead."
        )
    passthrough = [quoted(name) for name in df.columns if name not in columns]
    if packed:
        return df.select(
            *passthrough,
            *(
                _packed_indicators(*item)
                for item in group_levels_by_category(indicators).items()
            ),
        )
    # Passing Spark one SQL string per column is much faster than building a tree of Column objects.
    flags = (
        F.expr(
            f"int(coalesce({quoted(row.category)}, {_sql_string_literal(MISSING_CATEGORY)}) = {_sql_string_literal(row.level)})"
        ).alias(row.indicator)
        for row in indicators
    )
    return df.select(*passthrough, *flags)


def group_levels_by_category(levels: Iterable[Row]) -> dict[str, list[Row]]:
    """Group `fit_levels` rows by category, ordered by position."""
    grouped = {}
    for level in sorted(levels, key=lambda level: level.position):
        grouped.setdefault(level.category, []).append(level)
    return grouped


def active_indicator_name(flags: Mapping[str | tuple[str, ...], Column]) -> Column:
    """Return the name of the indicator set to 1 among a category's `flags`, or null if none is.

    A key that is a tuple of names maps to the packed column holding those indicators.
    """

    def lookup_name(names: Iterable[str], position: Column) -> Column:
        return F.get(_string_array_literal(names), position.cast("int") - 1)

    unpacked = {name: flag for name, flag in flags.items() if isinstance(name, str)}
    return F.coalesce(
        lookup_name(
            unpacked,
            F.array_position(F.array(*unpacked.values()).cast("array<int>"), 1),
        ),
        *(
            lookup_name(key, (F.instr(flags[key], "1") + 1) / 2)
            for key in flags
            if key not in unpacked
        ),
    )


def _packed_indicators(category: str, levels: Sequence[Row]) -> Column:
    """Build each row's packed indicators as a substring of a template of zeros around one 1."""
    width = len(levels)
    position = F.array_position(
        _string_array_literal(row.level for row in levels),
        fill_missing_category(quoted(category)),
    )
    template = F.lit("0," * (width - 1) + "1" + ",0" * width).cast("binary")
    digits = F.substring(
        template, 2 * (width - position.cast("int")) + 1, 2 * width - 1
    )
    return as_run(digits.cast("string"), category, [row.indicator for row in levels])


def _string_array_literal(values: Iterable[str]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def _sql_string_literal(value: str) -> str:
    """Return a SQL expression for any string, hex-encoded so that nothing needs escaping."""
    return f"string(X'{value.encode().hex()}')"
