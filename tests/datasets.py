"""Builders for small test datasets. All data, including the corrupted values, is synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from gridledger.sources.feeds import DATE, FEEDS, NUMBER, Feed
from tests.support import make_arrow_table, at, make_raw_row

LINES_SCHEMA = (
    StructType()
    .add("feed", "string")
    .add("file_name", "string")
    .add("line_no", "long")
    .add("line_text", "string")
    .add("arrived_at", "timestamp")
)
EDITS_SCHEMA = (
    StructType()
    .add("edit_id", "long")
    .add("source_utility", "string")
    .add("der_type_source", "string")
    .add("der_type_canonical", "string")
)

# Covers both sides of a month boundary and leaves a gap in March.
TIMES = (
    "2025-01-03",
    "2025-01-31 23:59:59.999999",
    "2025-02-01",
    "2025-02-20",
    "2025-04-02",
    "2025-04-30 12:00",
)
CIRCUITS = (
    "0015838",
    "0015839",
    "015838",
    "A-1",
    "a1",
    "A-1 ",
    "",
    "Ω7",
    "\U0001d538",
    "B|2",
    "C3",
    "D4",
    None,
)
UNKNOWN_CIRCUITS = ("0015830", "A_1", "--", "Z99")
DER_IDS = (*(f"P{number}" for number in range(40)), "p1", "P1 ", "", None)
NUMBERS = (
    "8",
    "8.0",
    "8.5",
    "12",
    " 3 ",
    "1.5E+1",
    "0",
    "-0",
    "-2",
    "0.0005",
    "0.3335",
    "1e999",
    ".5",
    "N/A",
    "١٢",
)
DATES = (
    "2024-11-02",
    "2024/11/02 10:00",
    "11/2/2024",
    "2025-06-30",
    "1900-01-01",
    "2/30/2025",
    " 2024-11-02",
    "TBD",
)
TYPE_CODES = (
    "RESPHOTO",
    "SolarPV",
    "Solar",
    "Wind",
    "Other",
    "Steam",
    "solar",
    "Mystery",
)
STATUSES = ("Queued", " queued", "Building", "Complete", "WITHDRAWN ", "")
TEXTS = ("1", "2", "10", "Y", "", "∅", "a|b", 'say "hi", twice', "～", "\U0001f600")

EDITS = (
    (1, "U1", "Mystery", "WIND"),
    (2, "U1", "Mystery", "HYDRO"),
    (3, "U2", "Solar", None),
    (4, "U2", "Wind", "WIND"),
    (5, "U1", "SolarPV", "HYBRID"),
    (6, "U2", "Never sent", "CHP"),
)

EDGE_CASE_FILES = {
    ("u2_circuits", "blank + 100% Ω.csv", "2025-05-09"): [
        "",
        "  ",
        "\ufeff Master_CDF ,COLOR",
        "N1,red",
        ",",
        "N2",
    ],
    ("u2_circuits", "repeats.csv", "2025-06-09"): [
        "color,master_cdf,Color,x.y,X.Y,,_own",
        "a,N3,b,c,d,e,f,g,,h",
    ],
    ("u2_circuits", "_header only.csv", "2025-05-10"): ["master_cdf,Never Filled"],
    ("u1_circuits", "nothing.csv", "2025-05-10"): [""],
    ("weather", "not a feed.csv", "2025-05-11"): ["day,sun", "1,yes,extra"],
}


def write_dataset(
    folder: Path,
    feeds: Mapping[Feed, Iterable[tuple]],
    lines: Iterable[tuple] = (),
    edits: Iterable[tuple] = (),
) -> str:
    """Write a dataset to ``folder`` as Parquet files. Omitted tables are written empty."""
    tables = {
        feed.name: make_arrow_table(feed.schema, feeds.get(feed, ())) for feed in FEEDS
    }
    tables.update(
        landing_lines=make_arrow_table(LINES_SCHEMA, lines),
        der_type_edits=make_arrow_table(EDITS_SCHEMA, edits),
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(
    folder: Path, timestamps: Sequence[str] = TIMES, seed: int = 1
) -> str:
    """Write low-cardinality keys, timestamps and values to combine ties, duplicates, reverted values and nulls."""
    rng = Random(seed)
    feeds = {feed: list(_generate_deliveries(rng, feed, timestamps)) for feed in FEEDS}
    files = {
        (feed.name, f"{feed.name}_{arrived_at}.csv", arrived_at): list(
            _generate_csv_lines(rng, feed)
        )
        for feed in FEEDS
        for arrived_at in ("2025-05-31 23:59:59.999999", "2025-06-01")
    }
    lines = (
        (feed, file_name, line_no, text, at(arrived_at))
        for (feed, file_name, arrived_at), file_lines in {
            **files,
            **EDGE_CASE_FILES,
        }.items()
        for line_no, text in enumerate(file_lines, start=1)
    )
    return write_dataset(folder, feeds, lines, EDITS)


def _generate_deliveries(
    rng: Random, feed: Feed, timestamps: Sequence[str]
) -> Iterator[tuple]:
    records = [
        _generate_record(rng, feed)
        for _ in range(10 if feed.key == (feed.circuit,) else 40)
    ]
    for ingested_at in timestamps:
        for record in rng.choices(records, k=len(records) * 2 // 3):
            if rng.random() < 0.6:
                column = rng.choice(feed.values[:3] + feed.values)
                record[column] = _generate_value(rng, feed, column)
            rescued_data = rng.choice(
                [None] * 8 + ['{"crew": "7", "note": "x"}', '{"crew": "8"}', "not json"]
            )
            source_file = f"{feed.name}_{ingested_at}_{rng.choice('ab')}.csv"
            yield make_raw_row(
                feed,
                ingested_at,
                **record,
                _rescued_data=rescued_data,
                _source_file=source_file,
            )
    yield make_raw_row(feed, timestamps[0])


def _generate_csv_lines(rng: Random, feed: Feed) -> Iterator[str]:
    """Yield a shuffled header with one missing and one extra column, then rows, some with the wrong field count."""
    columns = rng.sample(feed.columns[:-1], len(feed.columns) - 1)
    yield _format_csv_line([*(f" {name.upper()}" for name in columns), "Crew Code"])
    for _ in range(8):
        fields = [
            *map(_generate_record(rng, feed).get, columns),
            rng.choice(TEXTS),
            "surplus",
        ]
        yield _format_csv_line(fields[: len(columns) + rng.choice([-2, 1, 1, 1, 2])])


def _format_csv_line(fields: Sequence[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_record(rng: Random, feed: Feed) -> dict[str, str | None]:
    return {column: _generate_value(rng, feed, column) for column in feed.columns}


def _generate_value(rng: Random, feed: Feed, column: str) -> str | None:
    if column == feed.circuit:
        return rng.choice(
            CIRCUITS if column == feed.id else CIRCUITS + UNKNOWN_CIRCUITS
        )
    if column == feed.id:
        return rng.choice(DER_IDS)
    text_values = (
        TYPE_CODES
        if column.endswith("type")
        else STATUSES if column.endswith("status") else TEXTS
    )
    return rng.choice(
        [None, *{NUMBER: NUMBERS, DATE: DATES}.get(feed.kinds[column], text_values)]
    )
