"""Tests for the join of readings to rain reports: input scans, duplicates and null join keys."""

import pyarrow.parquet as pq
import pytest

from spokewind.streaming import weather
from spokewind.streaming.feeds import follow
from tests.comparing import collect_sorted_rows
from tests.counting import RowReadCounter
from tests.samples import (
    REPORT_HEADER,
    make_arrow_table,
    at,
    make_file_lines,
    make_report_line,
    make_snapshot,
)

PARIS = {"numer_sta": "07149", "city": "Paris"}
NOON = "2016-08-24 12:00"


def test_batch_is_scanned_once_for_readings_and_once_for_weather_lines(
    spark, data_with, monkeypatch
):
    counter = RowReadCounter(spark)
    monkeypatch.setattr(
        weather, "follow", lambda *args: map(counter.counting, follow(*args))
    )
    snapshots = [make_snapshot(f"2016-08-24 {hour:02}:00") for hour in range(24)]
    lines = make_file_lines({"08": [REPORT_HEADER, make_report_line(NOON, rr3="1")]})
    data_dir = data_with(
        station_snapshots=snapshots, weather_lines=lines, weather_sites=[PARIS]
    )
    assert weather.stream_rain_readings(spark, data_dir).count() == 3
    assert counter.total == 2 * (len(snapshots) + len(lines))


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_duplicates_match_once_and_null_join_keys_never_match(
    request, session, tmp_path, out_dir
):
    early = make_snapshot("2016-08-24 10:00")
    late = make_snapshot("2016-08-24 11:30", number=2)
    null_id_row = make_snapshot("2016-08-24 10:00", _id=None, number=3)
    overrides = [{"contract_name": None}, {"contract_name": "Lyon"}, {"number": None}]
    unmatched = [
        make_snapshot(**fields) for fields in (*overrides, {"collect_time": None})
    ]
    noon_report = make_report_line(NOON, rr3="1")
    later_report = make_report_line("2016-08-24 12:30", rr3="1")
    batches = [
        ([early, early, *unmatched], [REPORT_HEADER, noon_report, noon_report, ""]),
        ([early, late, late, null_id_row], [REPORT_HEADER, noon_report, later_report]),
    ]
    sites = [PARIS, {"numer_sta": "07150"}, {"city": "Lyon"}]
    pq.write_table(
        make_arrow_table("weather_sites", sites), tmp_path / "weather_sites.parquet"
    )
    for batch_id, (snapshots, lines) in enumerate(batches):
        batch = {
            "station_snapshots": snapshots,
            "weather_lines": make_file_lines({f"{batch_id}": lines}),
        }
        for table, rows in batch.items():
            (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows), table_dir / f"{batch_id}.parquet"
            )
        spark = request.getfixturevalue(session)
        matches_df = weather.stream_rain_readings(spark, str(tmp_path), out_dir)

    assert collect_sorted_rows(matches_df.select("number", "oid", "report_time")) == [
        (row["number"], row["_id"], at(time))
        for row in (early, late, null_id_row)
        for time in (NOON, "2016-08-24 12:30")
    ]
