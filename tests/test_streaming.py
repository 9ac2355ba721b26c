"""Tests for streaming tables with late data, cross-batch duplicates, interruptions and restarts."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokewind.sources import tables
from spokewind.streaming import stations, weather
from spokewind.streaming.landing import stream_dump_format
from spokewind.streaming.running import read_parquet_stream, run
from spokewind.streaming.status_changes import stream_status_changes
from tests.comparing import collect_sorted_rows
from tests.exports import current, last_written_partitions
from tests.samples import (
    REPORT_HEADER,
    make_arrow_table,
    at,
    make_file_lines,
    record,
    make_report_line,
    make_snapshot,
    write_tables,
)


class StreamInputFolder:
    """A streaming source directory that receives Parquet files for one input table."""

    def __init__(self, spark, folder: Path, table: str):
        folder.mkdir(parents=True)
        self.stream = read_parquet_stream(spark, str(folder), tables.SCHEMAS[table])
        self._paths = (
            folder / f"{file_index}.parquet" for file_index in itertools.count()
        )
        self._table = table

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(make_arrow_table(self._table, rows), next(self._paths))


@pytest.fixture
def snapshots(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(
        spark, tmp_path / "data" / "station_snapshots.parquet", "station_snapshots"
    )


@pytest.fixture
def lines(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(
        spark, tmp_path / "data" / "weather_lines.parquet", "weather_lines"
    )


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (stations.stream_station_counts, "count", [1, 2]),
        (stations.stream_station_board, "status", ["CLOSED"]),
        (stations.stream_update_dedup, "status", ["CLOSED", "OPEN"]),
        (stations.stream_contract_windows, "reading_count", [1, 1]),
        (stream_status_changes, "status", ["CLOSED"]),
        (stream_dump_format, "status", ["CLOSED", "OPEN", "OPEN"]),
        (weather.stream_weather_daily, "report_count", [3]),
        (weather.stream_rain_readings, "number", [1, 1, 1]),
    ],
)
def test_rerun_after_input_overwrite_matches_fresh_run(
    spark, tmp_path, job, column, expected
):
    lower_oid_row = make_snapshot("2016-08-24 11:00", status="CLOSED", last_update="5")
    retained_row = make_snapshot("2016-08-24 10:00")
    deleted_row = make_snapshot("2016-08-24 10:00", number=2)
    for rows in (
        [retained_row, deleted_row],
        [retained_row, lower_oid_row, retained_row],
    ):
        reports = [
            make_report_line(f"2016-08-24 1{n}:00", rr3="1") for n in range(len(rows))
        ]
        data_dir = write_tables(
            tmp_path,
            station_snapshots=rows,
            station_dump_lines=make_file_lines({"w1": map(record, rows)}),
            weather_lines=make_file_lines({"08": [REPORT_HEADER, *reports]}),
            weather_sites=[{"numer_sta": "07149", "city": "Paris"}],
        )
        result_df = job(spark, data_dir, f"{data_dir}/out")
    assert collect_sorted_rows(result_df.select(column)) == list(zip(expected))


def test_incremental_run_processes_only_new_data(spark, tmp_path, lines, out_dir):
    all_lines = make_file_lines(
        {
            "08.csv": [
                REPORT_HEADER,
                make_report_line("2016-08-01"),
                make_report_line("2016-09-01"),
            ]
        }
    )
    for batch, expected_days in ((all_lines[:2], 1), (all_lines[2:], 2), (None, 2)):
        if batch:
            lines.deliver(batch)
        assert (
            weather.stream_weather_daily(spark, str(tmp_path / "data"), out_dir).count()
            == expected_days
        )
        assert current(spark, f"{out_dir}/live_daily_means").endswith(
            str(expected_days)
        )
    assert last_written_partitions(spark, f"{out_dir}/live_daily_means") == [
        "part=2016-09"
    ]


def test_stream_reads_plain_text_files(spark, tmp_path):
    (tmp_path / "station_dump_lines").mkdir()
    (tmp_path / "station_dump_lines" / "w1.json").write_text(
        f"\r\n{record(make_snapshot())}\n"
    )
    formatted_df = stream_dump_format(spark, str(tmp_path))
    assert collect_sorted_rows(formatted_df.select("file_name", "line_no")) == [
        ("w1.json", 2)
    ]
