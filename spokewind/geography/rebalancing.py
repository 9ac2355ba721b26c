"""Nightly truck tours that move bikes from overstocked stations to those likely to run out.

1. :func:`compute_nightly_imbalances` compares each station's evening stock with historical demand.
2. :func:`balance_moves` matches supply and demand within a contract, in order of urgency.
3. :func:`split_into_tours` groups nearby moves into balanced tours of bounded size.
4. :func:`route_tours` orders the stops of each tour, subject to truck capacity.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.functions.geo import cartesian_m, hilbert_index, distance_m
from spokewind.functions.times import is_weekend
from spokewind.operators.joins import lookup_join
from spokewind.operators.ranking import with_prefix_sum
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import (
    POLL_ORDER,
    STATION_KEY,
    has_valid_position,
    is_valid_reading,
    polls_with_duplicates,
)

TRUCK_CAPACITY = 20
TOUR_BIKES = 60

# Safety stock: the minimum bikes and free stands a station should keep throughout a typical day.
RESERVE_BIKES = 2

_NIGHT_KEYS = ("contract_name", "night")
_SIDE_KEYS = (*_NIGHT_KEYS, "gives")
_TOUR_KEYS = (*_NIGHT_KEYS, "tour")
_URGENCY_SECTIONS = 64
_CURVE_SECTION_BITS = 12


def compute_nightly_imbalances(snapshots: DataFrame) -> DataFrame:
    """Find stations that end a day with a surplus or deficit of bikes for the next day.

    The safe stock range is derived from the station's average fall and rise from its morning level
    on days of the same type (weekday or weekend) as the next day. Only data up to that ``night`` is
    used. ``urgency`` is how far the stock is outside the range, ``gives`` flags a surplus, and
    ``amount`` is the number of bikes to move to reach the range's midpoint. A surplus is capped so
    that the station keeps enough bikes to cover its largest fall to date.
    """
    bikes = F.col("available_bikes")
    night = F.col("night")
    polls = polls_with_duplicates(
        snapshots.where(is_valid_reading() & has_valid_position()),
        bikes,
        "bike_stands",
        "lat",
        "lng",
    )
    morning_stock = F.min(F.struct(*POLL_ORDER, bikes)).available_bikes
    daily_stats = polls.groupBy(
        *STATION_KEY, F.col("timestamp").cast("date").alias("night")
    ).agg(
        (morning_stock - F.min(bikes)).alias("fall"),
        (F.max(bikes) - morning_stock).alias("rise"),
        F.max(F.struct(*POLL_ORDER, bikes, "bike_stands", "lat", "lng")).alias(
            "evening"
        ),
    )

    history_window = Window.partitionBy(*STATION_KEY).orderBy(night)

    def estimate_buffer(change_col: str) -> Column:
        weekend_avg = F.avg(F.when(is_weekend(night), F.col(change_col))).over(
            history_window
        )
        weekday_avg = F.avg(F.when(~is_weekend(night), F.col(change_col))).over(
            history_window
        )
        day_type_avg = F.when(is_weekend(F.date_add(night, 1)), weekend_avg).otherwise(
            weekday_avg
        )
        return (
            F.coalesce(day_type_avg, F.avg(change_col).over(history_window))
            + RESERVE_BIKES
        )

    stock = F.col("evening.available_bikes")
    stands = F.col("evening.bike_stands")
    # Scale both buffers down proportionally if together they exceed the station's capacity.
    scale = F.least(stands / (F.col("fall") + F.col("rise")), F.lit(1.0))
    min_stock = F.col("fall") * scale
    max_stock = stands - F.col("rise") * scale
    max_surplus = F.greatest(stock - F.col("worst_fall") - RESERVE_BIKES, F.lit(0))
    surplus = F.least(
        stock - F.round((min_stock + max_stock) / 2).cast("bigint"), max_surplus
    )
    return (
        daily_stats.withColumn("worst_fall", F.max("fall").over(history_window))
        .withColumns({"fall": estimate_buffer("fall"), "rise": estimate_buffer("rise")})
        .select(
            *STATION_KEY,
            night,
            "evening.lat",
            "evening.lng",
            stock.alias("evening_bikes"),
            stands,
            (surplus > 0).alias("gives"),
            F.abs(surplus).alias("amount"),
            F.floor(F.greatest(min_stock - stock, stock - max_stock)).alias("urgency"),
        )
        .where((F.col("urgency") > 0) & (F.col("amount") > 0))
    )


def balance_moves(imbalances: DataFrame) -> DataFrame:
    """Reduce the ``amount`` of the least urgent moves so each night's supply equals its demand."""
    imbalances = materialize(imbalances)
    amount = F.col("amount")
    is_supply = F.col("gives")
    supply, demand = (
        F.sum(F.when(side, amount).otherwise(0)) for side in (is_supply, ~is_supply)
    )
    budgets = imbalances.groupBy(*_NIGHT_KEYS).agg(
        F.least(supply, demand).alias("budget")
    )
    bucket = F.struct(
        (-F.col("urgency")).alias("rank"),
        F.pmod("number", F.lit(_URGENCY_SECTIONS)).alias("lot"),
    )
    cumulative = with_prefix_sum(imbalances, _SIDE_KEYS, bucket, ["number"], "amount")
    return (
        lookup_join(cumulative, budgets, _NIGHT_KEYS)
        .withColumn("amount", F.least(amount, F.col("budget") - F.col("total_before")))
        .where(amount > 0)
        .drop("budget", "total_before", "urgency")
    )


def split_into_tours(moves: DataFrame, tour_bikes: int) -> DataFrame:
    """Assign moves to a ``tour``, splitting a station's ``amount`` if it spans a tour boundary.

    Collections and deliveries each get a running total along a Hilbert curve. A tour covers the
    same range of both totals, so it delivers exactly as many bikes as it collects.
    """
    indexed = materialize(
        moves.withColumn("place", hilbert_index(F.col("lat"), F.col("lng")))
    )
    bucket = F.shiftright("place", _CURVE_SECTION_BITS)
    start, tour = F.col("total_before"), F.col("tour")
    end = start + F.col("amount")
    tour_ids = F.sequence(F.floor(start / tour_bikes) + 1, F.ceil(end / tour_bikes))
    tour_amount = F.least(end, tour * tour_bikes) - F.greatest(
        start, (tour - 1) * tour_bikes
    )
    return (
        with_prefix_sum(indexed, _SIDE_KEYS, bucket, ["place", "number"], "amount")
        .withColumn("tour", F.explode(tour_ids))
        .withColumn("amount", tour_amount)
        .drop("total_before")
    )


def route_tours(tours: DataFrame, truck_bikes: int) -> DataFrame:
    """Order each tour's stops, adding the distance to each stop and the truck load after it."""
    lat, lng = F.col("lat"), F.col("lng")
    move = F.struct(
        "place",
        "number",
        lat,
        lng,
        "evening_bikes",
        "bike_stands",
        F.array(*cartesian_m(lat, lng)).alias("point"),
        F.when(F.col("gives"), F.col("amount"))
        .otherwise(-F.col("amount"))
        .alias("surplus"),
    )
    # The list is bounded: each entry moves at least one bike, so there are at most two per bike.
    tour_moves = tours.groupBy(*_TOUR_KEYS).agg(
        F.sort_array(F.collect_list(move)).alias("calls")
    )
    route = _make_greedy_router(truck_bikes)(
        F.flatten("calls.point"), F.col("calls.surplus")
    )
    stops = tour_moves.select(
        *_TOUR_KEYS, "calls", F.posexplode(route).alias("turn", "visit")
    ).select(
        *_TOUR_KEYS,
        "turn",
        "visit.*",
        F.inline(F.array(F.get("calls", F.col("visit.call")))),
    )

    tour_window = Window.partitionBy(*_TOUR_KEYS).orderBy("turn")
    leg_m = distance_m(
        F.lag(lat).over(tour_window), F.lag(lng).over(tour_window), lat, lng
    )
    return stops.select(
        *_NIGHT_KEYS,
        F.col("tour").cast("int"),
        (F.col("turn") + 1).alias("stop"),
        "number",
        lat,
        lng,
        "bike_stands",
        "evening_bikes",
        F.when(F.col("loaded") > 0, "collect").otherwise("deliver").alias("action"),
        F.abs("loaded").alias("bikes"),
        F.sum("loaded").over(tour_window).alias("truck_load"),
        F.coalesce(leg_m, F.lit(0.0)).alias("leg_m"),
    )


def station_rebalancing_plan(
    spark: SparkSession,
    data_dir: str,
    truck_bikes: int = TRUCK_CAPACITY,
    tour_bikes: int = TOUR_BIKES,
) -> DataFrame:
    """Plan every contract's truck tours for the night after each observed day, one row per stop.

    A tour starts and ends empty, never carries more than ``truck_bikes`` and moves at most
    ``tour_bikes`` in total. The number of tours per night is not limited. Each plan uses only data
    polled up to its night.

    At each ``stop``, ``action`` is ``collect`` or ``deliver`` and ``bikes`` is the quantity.
    ``evening_bikes`` is the station's stock before rebalancing, ``truck_load`` is the load on
    departure, and ``leg_m`` is the distance from the previous stop.
    """
    if min(truck_bikes, tour_bikes) < 1:
        raise ValueError("a truck and a tour must each take at least one bike")
    moves = balance_moves(
        compute_nightly_imbalances(tables.station_snapshots(spark, data_dir))
    )
    return route_tours(split_into_tours(moves, tour_bikes), truck_bikes)


def _make_greedy_router(truck_bikes: int):
    """Build a routing UDF that greedily picks the stop with the lowest distance per bike moved."""

    def build_route(coordinates: np.ndarray, surplus: np.ndarray) -> list[dict]:
        points = coordinates.reshape(-1, 3)
        remaining = surplus.copy()
        visits = []
        load = 0
        current = int(np.argmax(remaining > 0))
        while (movable := np.clip(remaining, -load, truck_bikes - load)).any():
            candidates = np.flatnonzero(movable)
            distances = np.linalg.norm(points[candidates] - points[current], axis=1)
            current = int(
                candidates[np.argmin(distances / np.abs(movable[candidates]))]
            )
            visits.append({"call": current, "loaded": int(movable[current])})
            load += movable[current]
            remaining[current] -= movable[current]
        return visits

    @F.pandas_udf("array<struct<call: int, loaded: bigint>>")
    def build_routes(coordinates: pd.Series, surpluses: pd.Series) -> pd.Series:
        return pd.Series(
            [build_route(*tour) for tour in zip(coordinates, surpluses)], dtype=object
        )

    return build_routes
