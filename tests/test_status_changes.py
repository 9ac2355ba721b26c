"""Tests for status change detection, which skips sorting snapshots on days with a single status."""

import pyarrow.parquet as pq
import pytest
from spokewind.operators.sequences import timeline
from spokewind.streaming import status_changes
from spokewind.streaming.status_changes import stream_status_changes
from tests.comparing import collect_sorted_rows
from tests.samples import make_arrow_table, at, oid, make_snapshot


def test_sorts_snapshots_only_for_days_with_multiple_statuses(
    unbroadcast, data_with, monkeypatch
):
    timeline_row_counts = []

    def timeline_spy(df, *args):
        timeline_row_counts.append(df.count())
        return timeline(df, *args)

    monkeypatch.setattr(status_changes, "timeline", timeline_spy)
    open_rows = [
        make_snapshot(f"2016-08-2{day} {hour:02}:00")
        for day in range(4)
        for hour in range(24)
    ]
    closed_row = make_snapshot("2016-08-21 23:30", status="CLOSED")
    changes_df = stream_status_changes(
        unbroadcast, data_with(station_snapshots=[*open_rows, closed_row])
    )
    assert collect_sorted_rows(changes_df.select("status", "oid", "previous_time")) == [
        ("CLOSED", closed_row["_id"], at("2016-08-21 23:00")),
        ("OPEN", open_rows[48]["_id"], at("2016-08-21 23:30")),
    ]
    assert timeline_row_counts == [25]


def test_late_snapshot_marks_first_snapshot_of_stored_day_as_change(
    spark, tmp_path, out_dir
):
    tied_rows = [make_snapshot("2016-08-24 08:00", _id=oid(n)) for n in (7, 5, 5, 6)]
    initial_rows = [
        *tied_rows,
        make_snapshot("2016-08-24 09:00", _id=oid(1)),
        make_snapshot("2016-08-24 08:00", number=2),
        make_snapshot("2016-08-24 08:00", number=2, _id=None),
        *(
            make_snapshot("2016-08-24 07:00", **{column: None})
            for column in ("contract_name", "status")
        ),
    ]
    late_rows = [
        make_snapshot("2016-08-01", number=n, status="CLOSED") for n in (1, 2, None)
    ]
    (folder := tmp_path / "station_snapshots.parquet").mkdir()
    for batch_index, rows in enumerate([initial_rows, late_rows]):
        pq.write_table(
            make_arrow_table("station_snapshots", rows),
            folder / f"{batch_index}.parquet",
        )
        changes_df = stream_status_changes(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(
        changes_df.select("number", "oid", "timestamp", "previous_time")
    ) == [
        (1, oid(5), at("2016-08-24 08:00"), at("2016-08-01")),
        (2, None, at("2016-08-24 08:00"), at("2016-08-01")),
    ]
