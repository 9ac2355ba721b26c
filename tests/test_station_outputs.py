"""Tests for the output files and reports written by the station jobs."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from spokewind.sources import tables
from spokewind.sources.outputs import read_report
from spokewind.stations import extracts
from spokewind.stations.counts import ROLLUP_KEYS, station_count_ladder
from spokewind.stations.formatting import (
    FORMATTED_SCHEMA,
    format_snapshots,
    station_format,
    station_schema_report,
)
from spokewind.stations.quality import station_snapshot_validation
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.exports import current, read_export
from tests.samples import at, on, make_snapshot

TRICKY_TEXT = 'a;b "c"\nd é'


def test_formatting_adds_date_columns_and_fixes_name_encoding(
    spark, data_with, out_dir
):
    rows = [
        make_snapshot(collect_time="2016-08-22 10:11:12.123", company="Le vÃ©lo"),
        make_snapshot(collect_time="2016-08-28 23:59:59.999999", company=None),
        make_snapshot(collect_time="2016-08-28 23:59:59"),
    ]
    data_dir = data_with(station_snapshots=rows)
    formatted_df = station_format(spark, data_dir, out_dir)

    assert collect_sorted_rows(
        formatted_df.select("timestamp", "date", "day_dig", "day", "company")
    ) == [
        (at("2016-08-22 10:11:12.123"), on("2016-08-22"), 0, "Monday", "Le vélo"),
        (at("2016-08-28 23:59:59.999999"), on("2016-08-28"), 6, "Sunday", None),
        (None, None, None, None, "Cyclo"),
    ]
    assert read_report(spark, f"{out_dir}/formatted") == {
        "schema": StructType.fromDDL(FORMATTED_SCHEMA).simpleString(),
        "columns_before": 17,
        "columns_after": 16,
        "row_count": 3,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        station_format(spark, data_dir, out_dir)
    with pytest.raises(Exception, match="unreadable time: 2016-08-28 23:59:59"):
        station_format(spark, data_dir, strict=True)


def test_schema_report_writes_ten_row_preview_per_table(spark, small_dir, out_dir):
    station_schema_report(spark, small_dir, out_dir)
    landed_df = tables.station_snapshots(spark, small_dir)
    for name, table_df in {
        "landed": landed_df,
        "formatted": format_snapshots(landed_df),
    }.items():
        preview_df = spark.read.parquet(current(spark, f"{out_dir}/{name}_preview"))
        assert preview_df.count() == 10 and preview_df.exceptAll(table_df).isEmpty()


def test_count_rollup_exports_nine_tables_and_replaces_them_on_rerun(
    spark, data_with, out_dir
):
    station_count_ladder(spark, data_with(station_snapshots=[make_snapshot()]), out_dir)
    rows = [make_snapshot(name=TRICKY_TEXT)] * 2 + [
        make_snapshot(country=None, status="CLOSED")
    ]
    station_count_ladder(spark, data_with(station_snapshots=rows), out_dir)

    for level, keys in enumerate(ROLLUP_KEYS, start=1):
        header, groups = read_export(current(spark, f"{out_dir}/count_{level}"))
        assert header == [*keys, "count"]
        assert [(group[0], group[-1]) for group in groups] == [
            ("", "1"),
            ("France", "2"),
        ]
        assert (TRICKY_TEXT in groups[1]) == ("name" in keys)


@pytest.fixture
def around_the_week(data_with) -> str:
    times = [
        "08-23 23:59:59.999999",
        "08-24 00:00",
        "08-30 23:59:59.999999",
        "08-31 00:00",
    ]
    rows = [
        make_snapshot(f"2016-{time}", number=n, address=TRICKY_TEXT)
        for n, time in enumerate(times)
    ]
    rows += [
        make_snapshot(number=4, contract_name="Paris "),
        make_snapshot(number=5, contract_name="PARIS"),
    ]
    return data_with(
        station_snapshots=[
            *rows,
            make_snapshot(number=6, collect_time="2016-08-24 noon"),
        ]
    )


@pytest.mark.parametrize(
    "job, output, numbers",
    [
        (extracts.station_subset_one_day, "one_day", [1, 4, 5]),
        (extracts.station_subset_between_dates, "between_dates", [1, 2, 4, 5]),
        (extracts.station_contract_week, "contract_week", [1, 2]),
    ],
)
def test_extract_exports_the_rows_it_returns(
    spark, around_the_week, out_dir, job, output, numbers
):
    result_df = job(spark, around_the_week, out_dir)
    folder = current(spark, f"{out_dir}/{output}")
    header, rows = read_export(folder)
    report = read_report(spark, folder)

    assert sorted(row.number for row in result_df.collect()) == numbers
    assert header == result_df.columns
    assert sorted(int(row[header.index("number")]) for row in rows) == numbers
    assert rows[-1][header.index("address")] == TRICKY_TEXT
    assert report["row_count"] == len(report["preview"]) == len(numbers)


def test_contract_subset_keeps_undated_rows_and_is_not_overwritten(
    spark, around_the_week, out_dir
):
    extracts.station_subset_contract(spark, around_the_week, out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/contract")
    assert sorted(row.number for row in stored_df.collect()) == [0, 1, 2, 3, 6]
    assert read_report(spark, f"{out_dir}/contract")["row_count"] == 5
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        extracts.station_subset_contract(spark, around_the_week, out_dir)


def test_contract_week_reuses_stored_subset_for_other_weeks(
    spark, around_the_week, empty_dir, out_dir
):
    extract_week = extracts.station_contract_week
    extract_week(spark, around_the_week, out_dir)
    next_week_df = extract_week(
        spark, empty_dir, out_dir, after="2016-08-30", before="2016-09-07"
    )
    assert [row.number for row in next_week_df.collect()] == [3]
    other_contract_df = extract_week(spark, around_the_week, out_dir, contract="PARIS")
    assert [row.number for row in other_contract_df.collect()] == [5]


def test_refreshed_subset_includes_new_snapshots(
    spark, around_the_week, empty_dir, out_dir
):
    extract_week = extracts.station_contract_week
    assert extract_week(spark, empty_dir, out_dir).isEmpty()
    refreshed_df = extract_week(
        spark, around_the_week, out_dir, refresh=True, unordered=True
    )
    assert sorted(row.number for row in refreshed_df.collect()) == [1, 2]


def test_station_with_changed_attributes_has_two_location_rows(
    spark, data_with, out_dir
):
    rows = [
        make_snapshot(),
        make_snapshot(available_bikes=9),
        make_snapshot(bonus=True, lat=None),
    ]
    extracts.station_locations(spark, data_with(station_snapshots=rows), out_dir)
    header, locations = read_export(current(spark, f"{out_dir}/locations"))
    assert header == list(extracts.LOCATION_COLUMNS)
    assert [(location[2], location[7]) for location in locations] == [
        ("false", "48.85"),
        ("true", ""),
    ]


def test_validation_splits_accepted_and_rejected_without_data_loss(
    spark, awkward_dir, out_dir
):
    violations_df = station_snapshot_validation(spark, awkward_dir, out_dir)
    accepted_df, rejected_df = (
        spark.read.parquet(f"{out_dir}/{name}") for name in ("accepted", "rejected")
    )

    combined_df = accepted_df.unionByName(rejected_df.drop("rules"))
    assert_same_rows(combined_df, tables.station_snapshots(spark, awkward_dir))
    assert {row._id for row in rejected_df.collect()} == {
        row.oid for row in violations_df.collect()
    }
    counts_by_rule = dict(violations_df.groupBy("rule").sum("copies").collect())
    assert (
        read_report(spark, f"{out_dir}/rejected") == counts_by_rule
        and len(counts_by_rule) == 6
    )


def test_job_writes_nothing_outside_its_output_folder(spark, around_the_week, out_dir):
    paths_before = sorted(Path(around_the_week).rglob("*"))
    extracts.station_contract_week(spark, around_the_week, out_dir)
    assert sorted(Path(around_the_week).rglob("*")) == paths_before
    assert [str(path) for path in Path(out_dir).parent.iterdir()] == [out_dir]
