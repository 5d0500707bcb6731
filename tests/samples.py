"""Test input data. All of it, including the malformed text, is synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loafcast.sources.inputs import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
DAILY, SLICED = "Dnevni hleb", "Rezani hlebovi"

CATALOG = [
    ("P0", "White loaf", DAILY),
    ("P1", "Sliced rye", SLICED),
    ("P2", "Brown loaf", DAILY),
]
HOLIDAY_RULES = [
    (1, "New Year", 1, 1, None, True),
    (2, "New Year, second day", 1, 2, None, True),
    (3, "May Day", 5, 1, None, True),
    (4, "May Day, second day", 5, 2, None, True),
    (5, "Armistice", 11, 11, None, True),
    *[(8 + offset, "Easter", None, None, offset, False) for offset in (-2, -1, 0, 1)],
]

# Shop IDs that expose bugs in trimming, case sensitivity, escaping and Unicode sort order.
EDGE_CASE_IDS = [
    "T7",
    "T7 ",
    " T7",
    "t7",
    'T"7"|x,y',
    "T\\7\t\n",
    "T\uffee",
    "T\U0001f35e",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using the declared schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, path / f"part{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def read_table(data_dir: str | Path, name: str) -> pa.Table:
    """Read an input table's declared columns and cast them to their declared types."""
    schema = make_arrow_table(name, []).schema
    return pq.read_table(Path(data_dir, f"{name}.parquet"), columns=schema.names).cast(
        schema
    )


class IncrementalSource:
    """A copy of a data directory in which selected tables arrive in random batches, one file at a time."""

    def __init__(
        self,
        source_dir: str,
        target_dir: Path,
        incremental_tables: Sequence[str],
        num_batches: int,
    ):
        static_tables = {
            name: read_table(source_dir, name)
            for name in SCHEMAS
            if name not in incremental_tables
        }
        self.folder = write_tables(target_dir, **static_tables)
        self._pending = [{} for _ in range(num_batches)]
        for name in incremental_tables:
            table = read_table(source_dir, name)
            shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
            for batch_index, batch in enumerate(self._pending):
                batch[name] = table.take(shuffled_indices[batch_index::num_batches])

    def land(self) -> None:
        """Write the next batch of each incremental table."""
        write_tables(self.folder, **self._pending.pop())


def line(
    shop_id: str, product_id: str, day: date, quantity: float, hours_late: float = 20
) -> tuple:
    """Build a delivery or return record loaded `hours_late` hours after the start of `day`."""
    loaded_at = datetime.combine(day, time()) + timedelta(hours=hours_late)
    return "C0", shop_id, day.isoformat(), product_id, quantity, loaded_at


def days_from(start: date, count: int, gap: int = 1) -> list[date]:
    return [start + timedelta(days=gap * step) for step in range(count)]


def feed_file(
    name: str, movement_type: str, lines: Sequence[str | None]
) -> list[tuple]:
    return [
        (name, line_no, movement_type, datetime(2022, 1, 9, 7), text)
        for line_no, text in enumerate(lines, 1)
    ]


def _edge_case_deliveries() -> list[tuple]:
    start = date(2021, 3, 1)
    loaded_at = datetime(2021, 3, 28, 2, 30)
    rows = []
    for i, shop_id in enumerate(EDGE_CASE_IDS):
        days = days_from(start, 62 + i, gap=1 + i % 4)
        rows += [
            line(shop_id, f"P{i % 3}", day, 10 + (day.day * i) % 7) for day in days
        ]
    for shop_id, count in (("T60", 60), ("T61", 61), ("T1", 1)):
        rows += [
            line(shop_id, "P0", day, 10.0, hours_late=30)
            for day in days_from(start, count, gap=5)
        ]
    rows += [line("Tzero", "P3", day, 0.0) for day in days_from(start, 61)]
    rows += [
        line("Tminus", "P1", day, -5.0, hours_late=-1.5)
        for day in days_from(date(2021, 10, 25), 65)
    ]
    rows += [
        line("Tpause", "P1", start + timedelta(days=offset), 1.0)
        for offset in (0, 14, 29, 30, 58, 44)
    ]
    rows += [
        line("T1", "P1", start, quantity)
        for quantity in (0.0, -0.0, NAN, INFINITY, -INFINITY, None)
    ]
    rows += [
        line("T1", product_id, start, 3.0)
        for product_id in ("P4", "P5", "P6", "P7", "P9", "p0", "NA", "", None)
    ]
    raw_dates = [
        "1900-01-01",
        "1899-12-31",
        "2100-01-01",
        "2021-02-29",
        "2020-02-29T",
        "2021-03-01x",
        " 2021-03-01",
    ]
    raw_dates += [
        "2021-03-1 ",
        "2021-03-01\n",
        "2021-03-01 a\nb",
        "２０２１-03-01",
        "+2021-03-01",
        "NaN",
        None,
    ]
    rows += [("C0", "T1", raw_date, "P2", 2.0, loaded_at) for raw_date in raw_dates]
    rows += [
        (customer_id, "T1", "2021-03-02", "P2", 2.0, loaded_at)
        for customer_id in ("N/A", "n/a", "NA ", "", None)
    ]
    return rows


def _edge_case_returns() -> list[tuple]:
    days = days_from(date(2021, 3, 1), 8, gap=5)
    rows = [
        line("T61", "P0", day, quantity)
        for day, quantity in zip(days, (0.5, -2, 1, 10, 12, 0.5, 9.5, NAN))
    ]
    rows += [
        line("T61", "P0", days[5], 0.5, hours_late=900),
        line("T61", "P0", days[0] + timedelta(days=2), 3),
    ]
    rows += [
        line("T61", "P0", date(2021, 2, 27), 4),
        line("T60", "P0", date(2022, 1, 3), 4),
    ]
    rows += [
        line("T7", "P0", date(2021, 5, 1) + timedelta(days=offset), 2)
        for offset in (7, 8)
    ]
    return [
        *rows,
        line("Tminus", "P1", date(2021, 11, 1), 2),
        line("Tnever", "P0", days[0], 0.25),
    ]


def _edge_case_feed() -> list[tuple]:
    valid = [
        "C0|T60|2022-01-03|P0|10",
        "C0|T61|2021-08-02|P0|+10.0|",
        "C0|T61|2021-03-01 08:00|P0|0|\r",
    ]
    valid += [f"C0|Tnew|{day}|P2|{day.day}" for day in days_from(date(2021, 12, 1), 70)]
    invalid = [
        "",
        "\r",
        "\r\r",
        None,
        "|",
        "C0|T1|2022-01-03|P0|1||",
        "C0|T1|2022-01-03|P0|1| ",
        "C0|T1|NULL|P0|x",
    ]
    invalid += [
        f"C0|T1|2022-01-03|P0|{text}"
        for text in ("1.", ".5", "1e3", " 1", "1\n", "٣", "1" * 16, "Infinity")
    ]
    deliveries = feed_file(
        "odd_deliveries.csv", "delivery", [*valid, *invalid, '"C0|T1"|2022-13-01|P0|1']
    )
    returns = feed_file(
        "odd_returns.csv",
        "return",
        ["C0|T61|2021-03-01|P0|0.5", "C0|T61|2021-03-06|P0|0.5"],
    )
    return [
        *deliveries,
        *deliveries,
        *returns,
        *feed_file("odd_notes.csv", "note", valid[:1]),
    ]


def _edge_case_search_log() -> list[tuple]:
    def log_rows(
        search_id: int, candidate_id: int, errors: Sequence, seconds: float | None = 1.0
    ) -> list[tuple]:
        params = (3, 10 + candidate_id, 0.05, 50, 1.0, "tweedie")
        return [
            (
                search_id,
                "gap",
                candidate_id,
                fold,
                *params,
                error,
                seconds,
                datetime(2021, 6, 1, fold, candidate_id),
            )
            for fold, error in enumerate(errors)
        ]

    tied = [
        *log_rows(1, 5, [1, 2, 3, 4]),
        *log_rows(1, 4, [4, 3, 2, 1 + 1e-12], NAN),
        *log_rows(1, 6, [3] * 4 + [0.1], None),
    ]
    return [
        *tied,
        *tied[:3],
        *log_rows(1, 1, [0.1, NAN, 0.1, 0.1]),
        *log_rows(1, 2, [0.1]),
        *log_rows(2, 0, [1, INFINITY, None]),
    ]


def _edge_case_scores() -> list[tuple]:
    run_dates = [date(2021, 2, 1), date(2021, 4, 29), date(2021, 12, 31)]
    scores = [2.5, 3.5, -0.3, NAN, -1.5, 100_000.0, 99_999.5, None, 0.5]
    series_keys = [
        (as_of, shop_id, f"P{i % 3}")
        for as_of in run_dates
        for i, shop_id in enumerate(EDGE_CASE_IDS)
    ]
    score_keys = [
        (*key, model)
        for key in series_keys
        for model in ("quantity", "gap", "quantity", "Gap")
    ]
    return [(-i, *key, scores[i % len(scores)]) for i, key in enumerate(score_keys, 1)]


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> str:
    """Copy a data directory and append rows that cover the boundary conditions of every rule."""
    write_tables(target_dir, **{name: read_table(source_dir, name) for name in SCHEMAS})
    return write_tables(
        target_dir,
        deliveries=_edge_case_deliveries(),
        product_returns=_edge_case_returns(),
        movement_feed=_edge_case_feed(),
        search_log=_edge_case_search_log(),
        past_scores=_edge_case_scores(),
        product_catalog=[
            *CATALOG,
            *CATALOG[:1],
            ("P3", 'Loaf, "large"\r\nsecond line', DAILY),
            ("P4", "Bun", DAILY),
            ("P4", "Bun", SLICED),
            ("P5", None, DAILY),
            ("P5", "NA", DAILY),
            ("P6", "null", DAILY),
            ("P7", "Roll", DAILY + " "),
            ("NA", "No code", DAILY),
        ],
        holiday_rules=[
            (-1, "Same day as another", 1, 1, None, False),
            (101, "Leap day", 2, 29, None, True),
            (102, "No such day", 13, -1, None, True),
            (103, "No date", None, 5, None, True),
            (104, "A year before Easter", 6, 6, -366, False),
            (105, "Too far from Easter", 6, 7, 367, False),
        ],
        stored_parameters=[
            ("gap", datetime(2022, 1, 1, 6, 0, 1), 3, 10, 0.3, 50, 1.0, "regression"),
            ("Quantity", datetime(2021, 12, 31), 3, 10, 0.3, 50, 1.0, "regression"),
        ],
    )


def patterned_quantity(shop: int, product: int, day: date) -> float:
    return 10 + 4 * shop + 5 * product + (8 if day.weekday() in (4, 5) else 0)


def patterned_deliveries() -> list[tuple]:
    """Generate deliveries with a known pattern and higher quantities on Fridays and Saturdays.

    Six shops receive product j every j + 1 days from July 2020 to April 2021. Six more have only a short history.
    """
    rows = [
        line(f"{shop:03d}", f"P{product}", day, patterned_quantity(shop, product, day))
        for shop in range(6)
        for product in range(3)
        for day in days_from(
            date(2021, 4, 29), 300 // (product + 1), gap=-(product + 1)
        )
    ]
    for shop in range(6, 12):
        days = days_from(date(2021, 3, 1), 5 * (shop - 6) + 1)
        rows += [
            line(f"{shop:03d}", "P0", day, patterned_quantity(shop, 0, day))
            for day in days
        ]
    return rows


def write_patterned_history(
    data_dir: Path, deliveries: Sequence[tuple] | None = None
) -> str:
    """Write a data directory based on `patterned_deliveries`. Only the gap model's parameters are a week old."""
    return write_tables(
        data_dir,
        deliveries=patterned_deliveries() if deliveries is None else deliveries,
        product_returns=[
            line("000", "P0", day, 2.0)
            for day in days_from(date(2020, 7, 6), 42, gap=7)
        ],
        product_catalog=CATALOG,
        holiday_rules=HOLIDAY_RULES,
        stored_parameters=[
            ("quantity", datetime(2021, 12, 25, 7), 4, 16, 0.5, 2, 1.0, "regression"),
            ("gap", datetime(2021, 12, 25, 6), 2, 4, 0.5, 2, 1.0, "regression"),
        ],
    )
