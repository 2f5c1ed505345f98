"""A small synthetic dataset of edge cases.

The data is heavily skewed: one account, one merchant, one timestamp and the duplicates of one
payment each make up a large share of the rows. Values fall on window, day and threshold boundaries,
and text is deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from tillwatch.sources import schemas

SCHEMAS = {
    "card_transactions": schemas.PAYMENTS,
    "fraud_reports": schemas.REPORTS,
    "payment_scores": schemas.SCORES,
    "transaction_file_lines": schemas.FILE_LINES,
    "report_file_lines": schemas.FILE_LINES,
    "mcc_industries": schemas.INDUSTRIES,
    "country_codes": schemas.COUNTRIES,
    "country_zones": schemas.ZONES,
    "postcode_areas": schemas.POSTCODE_AREAS,
    "orders": StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", LongType())
    .add("o_totalprice", DoubleType())
    .add("o_orderdate", TimestampNTZType()),
}

LOOKUPS = {
    "mcc_industries": [
        ("5411", "Food"),
        ("742", 'Cafés, "Bars" '),
        ("04", ""),
        ("", "A\r\nB"),
    ],
    "country_codes": [
        ("GB", "826"),
        ("NA", "516"),
        ("AU", "36"),
        ("XA", "1"),
        ("XB", "2"),
        ("XC", "3"),
    ],
    "country_zones": [
        ("GB", 1, "Europe/London"),
        ("NA", 4, "Africa/Lagos"),
        ("AU", 2, "Australia/Sydney"),
        ("AU", -1, "Australia/Lord_Howe"),
        ("XA", 1, "Mars/Olympus"),
        ("XA", 2, "Asia/Tokyo"),
        ("XB", 1, "+05:00"),
    ],
    "postcode_areas": [("E",), ("SW",), ("KY",), ("KY",), ("É",)],
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "123",
        "abc",
        " a1",
        "a1 ",
        "a1\n",
        "a1\r",
        "a\r\n1",
        "é1",
        "A1",
        "a-1",
    ),
    *(
        '"',
        '""',
        '"a1"',
        "a,1",
        "a\\",
        'a\\"1',
        "#1",
        "\ufeffa1",
        "null",
        "NaN",
        "\\N",
        "a\t1",
    ),
    *("\U0001f4b3", "～", "missing_value", "x1" * 1500),
]

_START_TIME = datetime(2022, 1, 1, tzinfo=UTC)
_HOT_TIMESTAMP = datetime(2022, 3, 27, tzinfo=UTC)
_POSTCODES = ("e14", "SW1A", "1E9", "KY11", "ZZ1", "90210")
_PAYMENT_HEADER = ",".join(schemas.DELIVERED_PAYMENTS.names)

_PAYMENT_FILES = {
    "plain.csv": [
        _PAYMENT_HEADER,
        "2022-01-01T10:00:00Z,e1,a1,m1,05,NA, e14 ,5,10",
        "2022-01-01T10:00:00-03:30,e2,a1,m1,1,1,,5,-0.5",
        '2022-01-01T10:00:00Z,"e,3","a ""x"", b","",1,1,"""",5,9999999999999999.99',
        '2022-01-01T10:00:00Z,e4,a1,m1,1,1,12" pipe,5,1',
        ",,,,,,,,",
        "",
        "\r",
        " ",
        _PAYMENT_HEADER,
        '2022-01-01T10:00:00Z,"e5,a1,m1,1,1,E1,5,1',
        '2022-01-01T10:00:00Z,e5,a1,m1,1,1,E1,5,"1""',
        "2022-01-01T10:00:00Z,e6,a1,m1,1,1,E1,5",
        "2022-01-01T10:00:00Z,e6,a1,m1,1,1,E1,5,1,",
        *(
            f"{timestamp},e7,a1,m1,1,1,E1,5,oops"
            for timestamp in (
                "2022-02-29T00:00:00Z",
                "2022-01-01T24:00:00Z",
                "2022-01-01 10:00:00Z",
            )
        ),
        *(
            f"2024-02-29T23:59:59+14:00,e8,a1,m1,1,1,E1,5,{amount}"
            for amount in (
                "1.",
                ".5",
                "1.234",
                "1e3",
                "+1",
                " 1",
                "1" * 17,
                "١",
                "007.10",
            )
        ),
    ],
    "reordered.csv": [
        '\ufeffnote,transaction_amount,"event_id"\r',
        '"x, y",2.5,e9\r',
        "1,e9\r",
    ],
    "header_only.csv": [_PAYMENT_HEADER],
}

_REPORT_FILES = {
    "plain.csv": [
        "reported_time,event_id",
        "2021-01-01T00:00:00Z,copied",
        "2021-01-01T00:00:00Z,copied",
        "2022-01-01T01:00:00+01:00, new",
        "2022-01-01T00:00:00Z,",
        ",e1",
        "2022-13-01T00:00:00Z,e1",
        "",
        "2022-01-01T00:00:00Z,e1,x",
    ],
    "reordered.csv": [
        "\ufeffevent_id,reported_time\r",
        *(f"e{i},2022-04-01T00:00:00Z\r" for i in range(0, 900, 7)),
    ],
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, payments: int = 1500, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = [_make_payment_row(rng, i) for i in range(payments)]
    rng.shuffle(rows)
    return write_tables(
        data_dir,
        card_transactions=rows,
        fraud_reports=_reports(rng, rows),
        payment_scores=[
            _make_score_row(rng, i, rng.choice(rows)) for i in range(payments)
        ],
        transaction_file_lines=_make_line_rows(_PAYMENT_FILES),
        report_file_lines=_make_line_rows(_REPORT_FILES),
        orders=[_make_order_row(rng, i) for i in range(payments // 2)],
        **LOOKUPS,
    )


def _make_payment_row(rng: random.Random, index: int) -> tuple:
    def maybe_replace(
        value: object, *replacements: object, probability: float = 0.1
    ) -> object:
        return rng.choice(replacements) if rng.random() < probability else value

    base_time = _START_TIME + timedelta(hours=index // 2 + 1500 * (index // 600))
    offsets = [timedelta(microseconds=1), timedelta(minutes=-30), timedelta(days=-7)]
    timestamp = maybe_replace(
        base_time,
        *(base_time + offset for offset in offsets),
        _HOT_TIMESTAMP,
        probability=0.45,
    )
    timestamp = maybe_replace(
        timestamp,
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
        probability=0.02,
    )
    event_id = maybe_replace(
        f"e{index}", None, None, f"e{index // 2}", *EDGE_CASE_STRINGS
    )
    timestamp, event_id = maybe_replace(
        (timestamp, event_id), (_HOT_TIMESTAMP, "copied"), probability=0.12
    )
    account = maybe_replace(
        maybe_replace(f"a{rng.randrange(25)}", "busy1", probability=0.4),
        *EDGE_CASE_STRINGS,
    )
    merchant = maybe_replace(
        maybe_replace(f"m{rng.randrange(90)}", "busy1", "a1", probability=0.5),
        *EDGE_CASE_STRINGS,
    )
    amount = (
        Decimal("19.99") if account == "a3" else Decimal(rng.randrange(1, 9000)) / 100
    )
    return (
        3 * index - 1000,
        timestamp,
        event_id,
        account,
        merchant,
        maybe_replace(rng.choice(["5411", "742", "04", "4"]), *EDGE_CASE_STRINGS),
        maybe_replace(
            rng.choice(["826", "826", "516", "36", "1", "2", "3"]), *EDGE_CASE_STRINGS
        ),
        maybe_replace(rng.choice(_POSTCODES), *EDGE_CASE_STRINGS, probability=0.3),
        maybe_replace(rng.choice(["5", "81", "0"]), None, "", "05"),
        maybe_replace(
            amount, None, Decimal(0), -amount, amount * 1000, Decimal("2.50")
        ),
    )


def _reports(rng: random.Random, payments: list[tuple]) -> list[tuple]:
    reports = [
        (_HOT_TIMESTAMP, "copied"),
        (_START_TIME, None),
        (_START_TIME, "unknown"),
        (None, "e1"),
    ]
    for _, transaction_time, event_id, *_ in rng.sample(payments, len(payments) // 12):
        midnight = (transaction_time or _START_TIME).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            delay = timedelta(days=rng.choice([-2, 0, 1, 1, 7, 30.5]))
            reports.append((midnight + delay, event_id))
    return reports


def _make_score_row(rng: random.Random, index: int, payment: tuple) -> tuple:
    score = round(rng.random() ** 3 * 0.52, rng.choice([2, 3, 6]))
    edge_case_score = rng.choice(
        [None, float("nan"), -1.0, 99.0, -0.0, 0.0, 1.0, 0.05, 0.1, 0.3]
    )
    return (
        index,
        payment[2],
        payment[1],
        payment[9],
        edge_case_score if rng.random() < 0.1 else score,
    )


def _make_order_row(rng: random.Random, index: int) -> tuple:
    customer = rng.choice([None, 1, 1, 1, 2, *rng.choices(range(3, 40), k=3)])
    price = 0.1 if customer == 2 else round(rng.uniform(-50, 900), rng.choice([2, 9]))
    edge_case_price = rng.choice([None, float("nan"), float("inf"), float("-inf"), 0.0])
    # This local time falls in a DST gap in the test session's time zone.
    dst_gap_time = datetime(2022, 9, 25, 3)
    days = rng.choice([0, 1, 30, 335, 365, -20_000])
    micros = rng.choice([0, 0, 1, 10**10])
    timestamp = (
        None
        if index % 50 == 0
        else dst_gap_time + timedelta(days=days, microseconds=micros)
    )
    return (
        500 - index,
        customer,
        edge_case_price if index % 13 == 0 and customer != 2 else price,
        timestamp,
    )


def _make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, 5 + 2 * i, line) for name in files for i, line in enumerate(files[name])
    ]
