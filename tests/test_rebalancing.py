"""Tests for rebalancing tour feasibility, station capacity limits and station priority."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokewind.geography.rebalancing import station_rebalancing_plan
from spokewind.geography.roster import assign_tours
from spokewind.sources.tables import TRUCK_SCHEMA, table_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_snapshot

TRUCK_BIKES, TOUR_BIKES = 6, 15
TOUR_KEY = ["contract_name", "night", "tour"]


def collect_stops(plan_df) -> pd.DataFrame:
    stops = plan_df.toPandas().sort_values([*TOUR_KEY, "stop"])
    return stops.assign(
        loaded=stops.bikes.where(stops.action == "collect", -stops.bikes)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_every_tour_is_feasible(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    stops = collect_stops(
        station_rebalancing_plan(spark, data_dir, TRUCK_BIKES, TOUR_BIKES)
    )
    tours = stops.groupby(TOUR_KEY)

    assert stops.tour.max() > 1 and (stops.bikes > 0).all()
    assert (tours.cumcount() + 1 == stops.stop).all()
    assert (tours.loaded.cumsum() == stops.truck_load).all()
    assert stops.truck_load.between(0, TRUCK_BIKES).all()
    assert (tours.truck_load.last() == 0).all() and (tours.leg_m.first() == 0).all()
    assert (tours.bikes.sum() <= 2 * TOUR_BIKES).all()

    stations = stops.groupby(["contract_name", "night", "number"])
    morning_bikes = stations.evening_bikes.first() - stations.loaded.sum()
    assert (stations.action.nunique() == 1).all()
    assert morning_bikes.between(0, stations.bike_stands.first()).all()


def test_nightly_plan_ignores_future_snapshots(spark, medium_dir, data_with):
    rows = pq.read_table(table_path(medium_dir, "station_snapshots")).to_pylist()
    august_rows = [row for row in rows if (row["collect_time"] or "") < "2016-09"]
    expected_df = station_rebalancing_plan(spark, medium_dir).where(
        F.col("night") < "2016-09-01"
    )
    assert_same_rows(
        station_rebalancing_plan(spark, data_with(station_snapshots=august_rows)),
        expected_df,
    )


def test_prioritizes_emptiest_station_when_supply_is_limited(spark, data_with):
    bike_counts = {1: 20, 2: 0, 3: 1, 4: 10}
    rows = [
        make_snapshot(number=n, available_bikes=b, lat=48 + n / 100)
        for n, b in bike_counts.items()
    ]
    plan_df = station_rebalancing_plan(spark, data_with(station_snapshots=rows))
    assert collect_sorted_rows(
        plan_df.select("stop", "number", "action", "bikes", F.round("leg_m"))
    ) == [
        (1, 1, "collect", 10, 0),
        (2, 2, "deliver", 10, 1112),
    ]


def test_rejects_zero_truck_capacity(spark, empty_dir):
    with pytest.raises(ValueError, match="at least one bike"):
        station_rebalancing_plan(spark, empty_dir, truck_bikes=0)


def test_assigns_tours_round_robin_to_eligible_trucks(spark):
    stops = [(1, "collect", 0.0), (2, "deliver", 1200.0)]
    tours = [("Paris", 1), ("Paris", 2), ("Paris", 3), ("Lyon", 1)]
    stops_df = spark.createDataFrame(
        [(*tour, "night", *stop, 10, 48.0, 2.0) for tour in tours for stop in stops],
        "contract_name tour night stop action leg_m bikes lat lng".split(),
    )
    fleet = [
        (1, 48.0, 20, 39),
        (2, 48.0, 19, 480),
        (3, None, 20, 480),
        (4, 48.027, 30, 480),
    ]
    trucks = [
        (truck_id, "Paris", "", lat, 2.0, *limits) for truck_id, lat, *limits in fleet
    ]
    roster_df = assign_tours(stops_df, spark.createDataFrame(trucks, TRUCK_SCHEMA), 20)

    # Each tour takes 4 minutes to drive, 6 to park and 10 to load. Truck 4 starts 3 km away.
    schedule_df = roster_df.selectExpr(
        "truck_id", "start_minute", "round(minutes)", "fits_shift"
    )
    assert collect_sorted_rows(schedule_df) == [
        (1, 0, 20, True),
        (1, 20, 20, False),
        (4, 0, 40, True),
        (None, None, None, False),
    ]
