"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re
import threading

import pytest
from pyspark.sql import DataFrameWriter

from spokewind.geography import walking
from spokewind.operators import margins, skew
from spokewind.operators.describing import profile_columns
from spokewind.operators.graph import cheapest_paths
from spokewind.operators.joins import measure
from spokewind.operators.ranking import last_per
from spokewind.sources import tables
from spokewind.stations import extracts, history, readings
from spokewind.stations.counts import FINEST_KEYS, count_landed
from spokewind.stations.estimates import approx_fill_quantiles
from spokewind.stations.formatting import station_format
from spokewind.stations.quality import station_column_profile
from spokewind.stations.readings import latest_station_positions
from spokewind.streaming.weather import stream_rain_readings
from spokewind.study.enrichment import snapshot_weather_asof
from spokewind.weather.observations import parse_valid_reports
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.samples import (
    REPORT_HEADER,
    make_file_lines,
    make_report_line,
    make_snapshot,
)


def listed(plan: str, field: str) -> str:
    return " ".join(re.findall(rf"{field}: \[(.*?)\], [A-Z]", plan))


def columns_read(plan: str) -> list[str]:
    return sorted(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan)


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each DataFrame written to Parquet, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet
    plan_lock = threading.Lock()

    def write_spy(writer, path, *args, **kwargs):
        with plan_lock:
            plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


@pytest.mark.parametrize(
    "job, pushed",
    [
        (extracts.station_subset_one_day, "StringStartsWith(collect_time,2016-08-24)"),
        (extracts.station_subset_between_dates, "LessThan(collect_time,2016-08-31)"),
    ],
)
def test_date_extracts_push_down_filters(spark, small_dir, job, pushed):
    assert pushed in listed(get_physical_plan(job(spark, small_dir)), "PushedFilters")


def test_week_extract_prunes_date_partitions(spark, small_dir):
    plan = get_physical_plan(extracts.station_contract_week(spark, small_dir))
    assert "> 2016-08-23" in listed(plan, "PartitionFilters")


def test_count_landed_scans_only_key_columns_once(spark, small_dir):
    plan = get_physical_plan(
        count_landed(tables.station_snapshots(spark, small_dir), FINEST_KEYS)
    )
    assert columns_read(plan) == sorted(FINEST_KEYS)


def test_column_profile_scans_each_column_once(spark, small_dir):
    plan = get_physical_plan(station_column_profile(spark, small_dir))
    assert columns_read(plan) == sorted(tables.SNAPSHOT_COLUMNS)


@pytest.mark.parametrize("job", [history.station_regular_series])
def test_ordering_snapshots_shuffles_once_by_station_and_day(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    (shuffle,) = find_shuffles(plan)
    assert "_slice" in shuffle and "Python" not in plan
    assert "EqualTo(status,OPEN)" in listed(plan, "PushedFilters")
    assert len(columns_read(plan)) == 7 and plan.count("RLIKE") == 1


def test_latest_positions_use_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        latest_station_positions(tables.station_snapshots(spark, small_dir))
    )
    assert "partial_max" in plan.partition("Exchange")[2] and "Window" not in plan


def test_report_parsing_pushes_down_site_filter_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(
        parse_valid_reports(tables.weather_lines(spark, small_dir), "07149")
    )
    assert "StringContains(line,07149)" in listed(plan, "PushedFilters")
    assert not find_shuffles(plan)


def test_asof_join_shuffles_readings_twice_when_broadcast_is_disabled(
    unbroadcast, small_dir
):
    plan = get_physical_plan(snapshot_weather_asof(unbroadcast, small_dir))
    assert (
        len(find_shuffles(plan.partition("FileScan")[0])) == 2
        and plan.count("FileScan") == 1
    )


def test_fit_margins_shuffles_only_scaling_factors(unbroadcast, monkeypatch):
    plans = []

    def measure_spy(df):
        plans.append(get_physical_plan(df))
        return measure(df)

    monkeypatch.setattr(margins, "measure", measure_spy)
    cells_df = unbroadcast.range(12).selectExpr(
        "id % 3 a", "id % 4 b", "1D x", "8 by_a", "6 by_b"
    )
    targets = margins.Margin(["a"], "by_a"), margins.Margin(["b"], "by_b")
    assert {
        row.x for row in margins.fit_margins(cells_df, "x", *targets, 2).collect()
    } == {2.0}
    for plan in plans[1:]:
        join_subplan = plan.partition("SortMergeJoin")[2]
        assert "InMemoryTableScan" in join_subplan
        assert not find_shuffles(join_subplan.partition("InMemoryTableScan")[0])


def test_dense_cluster_without_payment_terminal_has_no_walking_edges(
    spark, data_with, monkeypatch
):
    edge_counts = []

    def cheapest_paths_spy(edges_df, *args):
        edge_counts.append(edges_df.count())
        return cheapest_paths(edges_df, *args)

    monkeypatch.setattr(walking, "cheapest_paths", cheapest_paths_spy)
    snapshots = [
        make_snapshot(number=n, lat=48.85 + n / 1e5, banking=False) for n in range(300)
    ]
    walks_df = walking.station_walk_to_banking(
        spark, data_with(station_snapshots=snapshots)
    )
    assert walks_df.filter("hops IS NULL").count() == 300 and edge_counts == [0]


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_streamed_readings_are_written_without_shuffle(
    request, session, data_with, out_dir, written_plans
):
    spark = request.getfixturevalue(session)
    wet = make_snapshot("2016-08-24 10:00")
    dry = make_snapshot("2016-08-24 13:00")
    data_dir = data_with(
        station_snapshots=[wet, wet, dry],
        weather_lines=make_file_lines(
            {"08": [REPORT_HEADER, make_report_line("2016-08-24 12:00", rr3="1")]}
        ),
        weather_sites=[{"numer_sta": "07149", "city": "Paris"}],
    )
    assert collect_sorted_rows(
        stream_rain_readings(spark, data_dir, out_dir).select("oid")
    ) == [(wet["_id"],)]
    plan = written_plans[f"{out_dir}/sited_readings/v000001"]
    assert not find_shuffles(plan.partition("Scan")[0])


def test_high_cardinality_column_is_profiled_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    num_rows = 10 * num_tasks
    profile_df = profile_columns(
        spark.range(num_rows).selectExpr("id * 3 AS many", "id % 2 AS few")
    )
    (repartition,) = (
        shuffle
        for shuffle in find_shuffles(get_physical_plan(profile_df))
        if "REPARTITION_BY_NUM" in shuffle
    )
    assert re.match(rf"hashpartitioning\(many#\w+, {num_tasks}\)", repartition)
    assert collect_sorted_rows(profile_df) == [
        ("few", num_rows, 0, 2, num_rows // 2, None),
        ("many", num_rows, 0, num_rows, 1, None),
    ]


def test_readings_are_deduplicated_in_bounded_partitions(spark, data_with, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    snapshots = [
        make_snapshot() for _ in range(spark.sparkContext.defaultParallelism + 3)
    ]
    quantiles_df = approx_fill_quantiles(
        spark, data_with(station_snapshots=snapshots * 2)
    )
    before_shuffle = get_physical_plan(quantiles_df).rpartition("Exchange")[2]
    assert f", {len(snapshots)}), REPARTITION_BY_NUM" in before_shuffle
    assert "Aggregate" not in before_shuffle
    assert collect_sorted_rows(quantiles_df) == [
        ("Paris", 10, len(snapshots), 0.25, 0.25, 0.25)
    ]


def test_heavily_duplicated_readings_are_deduplicated_before_shuffle(
    spark, data_with, monkeypatch
):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    quantiles_df = approx_fill_quantiles(
        spark, data_with(station_snapshots=[make_snapshot()] * 100)
    )
    assert "Aggregate" in get_physical_plan(quantiles_df).rpartition("Exchange")[2]


def test_partitioned_write_uses_concurrent_writers_and_restores_config(
    spark, data_with, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    limits = []

    def write_spy(*args):
        limits.append(int(spark.conf.get(conf_key)))
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    snapshots = [make_snapshot(f"2016-08-0{1 + n % 3}", number=n) for n in range(9)]
    formatted_df = station_format(spark, data_with(station_snapshots=snapshots))
    assert collect_sorted_rows(formatted_df.select("number", "day_dig")) == [
        (n, n % 3) for n in range(9)
    ]
    assert min(limits) > 3 and spark.conf.get(conf_key) == "0"


def test_station_positions_sort_only_latest_snapshots(spark, data_with, monkeypatch):
    sorted_counts = []

    def last_per_spy(df, *args):
        sorted_counts.append(df.count())
        return last_per(df, *args)

    monkeypatch.setattr(readings, "last_per", last_per_spy)
    tied = [make_snapshot("2016-08-25", lat=lat) for lat in (2.0, 1.0)]
    earlier = [make_snapshot(f"2016-08-24 10:{minute:02}") for minute in range(60)]
    data_dir = data_with(
        station_snapshots=[*tied, *earlier, make_snapshot("2016-08-26", lat=None)]
    )
    positions_df = latest_station_positions(tables.station_snapshots(spark, data_dir))
    assert collect_sorted_rows(positions_df) == [
        ("Paris", 1, 1.0, 2.35)
    ] and sorted_counts == [2]
