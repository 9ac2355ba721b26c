"""Test data builders. All stations, sites, pages and values are synthetic."""

import datetime
import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokewind.sources import tables

REPORT_HEADER = "numer_sta;date;ff;t;u;rr1;rr3;rr6;rr12;rr24;"
CALENDAR_HEADER = "date;weather;tempMax;tempMin;precipitation"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_arrival_counter = itertools.count(1)


def at(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.datetime.fromisoformat(text)


def on(text: str) -> datetime.date:
    """Parse an ISO 8601 date."""
    return datetime.date.fromisoformat(text)


def oid(sequence_number: int, prefix: str = "57b") -> str:
    """Build a record ID. A higher sequence number means a later arrival."""
    return f"{prefix}{sequence_number:021x}"


def make_snapshot(
    time: str | datetime.datetime = "2016-08-24 10:00", **changes
) -> dict:
    """Build a valid raw snapshot row whose ID sorts after all previously generated IDs."""
    collect_time = at(time) if isinstance(time, str) else time
    return {
        "_id": oid(next(_arrival_counter)),
        "address": "1 Quai des Essais",
        "available_bike_stands": 15,
        "available_bikes": 5,
        "banking": True,
        "bike_stands": 20,
        "bonus": False,
        "collect_time": collect_time.isoformat(" ", "microseconds"),
        "company": "Cyclo",
        "contract_name": "Paris",
        "country": "France",
        "last_update": "1472032000000",
        "name": "00001 - ESSAI",
        "number": 1,
        "lat": 48.85,
        "lng": 2.35,
        "status": "OPEN",
    } | changes


def record(row: Mapping, **dumping) -> str:
    """Serialize a raw snapshot row as a line of the JSON export."""
    flat = {name: value for name, value in row.items() if name not in ("lat", "lng")}
    nested = {
        "_id": {"$oid": row["_id"]},
        "last_update": {"$numberLong": row["last_update"]},
        "position": {"lat": row["lat"], "lng": row["lng"]},
    }
    return json.dumps(flat | nested, **dumping)


def make_trip(
    trip_id: int, origin: int | None, destination: int | None, **changes
) -> dict:
    """Build a rental log row."""
    return {
        "trip_id": 2**40 + trip_id,
        "contract_name": "Paris",
        "origin_number": origin,
        "destination_number": destination,
        "started_at": at("2016-08-24 10:10"),
        "ended_at": at("2016-08-24 10:25"),
    } | changes


def make_report_line(
    time: str, site: str = "07149", t="283.15", u="50", rr3="0.0"
) -> str:
    """Build a weather observation line with the columns in ``REPORT_HEADER``."""
    return f"{site};{at(time):%Y%m%d%H%M%S};2.0;{t};{u};0.0;{rr3};0.0;0.0;0.0;"


def make_file_lines(
    files: Mapping[str, Iterable[str]], key: str = "file_name"
) -> list[dict]:
    """Build one row per line of each text file, with 1-based line numbers."""
    return [
        {key: name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_day_cells(label: str = "Clear", high="21&deg;", low="12°", rain="0.50") -> str:
    """Build the HTML for one calendar day: its label, observed values and climate normals."""

    def render_values(high: str, low: str, rain: str) -> str:
        return (
            '<tr><td class="values highLow" colspan="2">\n'
            f'<span class="high"><span class="wx-value">{high}</span></span> |\n'
            f'<span class="low"><span class="wx-value">{low}</span></span></td></tr>\n'
            '<tr><td colspan="2" class="values precip">'
            f'<span class="wx-value">\n  {rain}\n\t\t</span><span>mm</span></td></tr>\n'
        )

    title = f'<tr><td class="show-for-large-up">\n  {label}\n  </td></tr>\n'
    return (
        title
        + render_values(high, low, rain)
        + render_values("99&#176;", "-99°", "9.99")
    )


def make_page(
    page_id: int,
    month: str,
    days: Sequence[str],
    site: str = "07149",
    fetched: str = "2016-11-01",
) -> dict:
    """Build a fetched page row for a month in ``yyyy/M`` format."""
    return {
        "page_id": page_id,
        "url": f"https://weather.example/history/{site}/{month}/1/month.html",
        "html": f"<html><body><table>{''.join(days)}</table></body></html>",
        "fetched_at": at(fetched),
    }


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    fields = (field.split() for field in tables.SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_table_folders(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write each table as a directory of three Parquet files, distributing rows round-robin."""
    for name, table_rows in rows.items():
        (table_dir := Path(tables.table_path(str(data_dir), name))).mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, table_rows[part::3]),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


def write_table_file(data_dir: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Write a table as a single Parquet file, overwriting any existing file."""
    pq.write_table(make_arrow_table(name, rows), tables.table_path(str(data_dir), name))


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all input tables to a directory. Tables with no rows supplied are written empty."""
    for name in tables.SCHEMAS:
        write_table_file(data_dir, name, rows.pop(name, []))
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)
