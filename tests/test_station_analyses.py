"""Tests for station analyses, using inputs small enough to verify by hand."""

import pytest

from spokewind.stations import history, network, quality
from tests.comparing import collect_sorted_rows
from tests.samples import at, on, make_snapshot


@pytest.fixture
def result(spark, data_with):
    """Provide a function that runs a job on snapshots and returns sorted rows without `contract_name`."""

    def run_job(job, rows: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, data_with(station_snapshots=rows)).drop("contract_name")
        )

    return run_job


def levels(bikes_by_time: dict[str, int]) -> list[dict]:
    return [
        make_snapshot(f"2016-08-{t}", available_bikes=n)
        for t, n in bikes_by_time.items()
    ]


def test_reverted_attribute_value_creates_new_version(result):
    capacity_by_day = {"01": 20, "02": 20, "10": 30, "11": None, "20": 20}
    rows = [
        make_snapshot(f"2016-08-{day}", bike_stands=capacity)
        for day, capacity in capacity_by_day.items()
    ]
    versions = result(history.station_attribute_history, rows)
    assert [(row[1], row[5], *row[-3:]) for row in versions] == [
        (1, 20, at("2016-08-01"), at("2016-08-10"), 2),
        (2, 30, at("2016-08-10"), at("2016-08-20"), 1),
        (3, 20, at("2016-08-20"), None, 1),
    ]


def test_outage_spans_midnight_and_ends_at_polling_gap(result):
    rows = levels({"01 23:00": 0, "02 00:30": 0, "02 03:00": 0, "02 04:00": 1})
    assert result(history.station_outage_episodes, rows) == [
        (1, 1, "empty", at("2016-08-01 23:00"), at("2016-08-02 00:30"), 2),
        (1, 2, "empty", at("2016-08-02 03:00"), at("2016-08-02 03:00"), 1),
    ]


def test_service_level_splits_durations_at_midnight(result):
    assert result(
        history.contract_service_level, levels({"01 23:00": 3, "01 23:30": 0})
    ) == [
        (on("2016-08-01"), 3600.0, 0.0, 1800.0, 0.0),
        (on("2016-08-02"), 3600.0, 0.0, 3600.0, 0.0),
    ]


def test_resampling_never_uses_future_readings(result):
    series = result(
        history.station_regular_series, levels({"01 10:00": 3, "01 10:30:01": 4})
    )
    assert [(f"{grid_time:%H:%M}", bikes) for _, grid_time, bikes, _, _ in series] == [
        ("10:00", 3),
        ("10:30", 3),
        ("11:00", 4),
        ("11:30", 4),
        ("12:00", 4),
    ]


def test_gap_is_flagged_silent_only_if_no_other_station_was_polled(result):
    rows = levels({"01 01:00": 1, "01 04:00": 1, "01 07:00": 1})
    other_station_rows = [
        make_snapshot("2016-08-01 01:05", number=2),
        make_snapshot("2016-08-01 04:05:01", number=3),
    ]
    assert result(quality.station_collection_gaps, rows + other_station_rows) == [
        (1, at("2016-08-01 01:00"), at("2016-08-01 04:00"), 10_800.0, True),
        (1, at("2016-08-01 04:00"), at("2016-08-01 07:00"), 10_800.0, False),
    ]


def test_stations_are_new_or_retired_relative_to_their_contract(result):
    days_by_station = {
        1: ("01", "30"),
        2: ("04", "27"),
        3: ("05", "30"),
        4: ("01", "26"),
    }
    rows = [
        make_snapshot(f"2016-08-{day}", number=n)
        for n, days in days_by_station.items()
        for day in days
    ]
    flags = [row[-2:] for row in result(network.station_lifecycle, rows)]
    assert flags == [(False, False), (False, False), (True, False), (False, True)]


def test_stands_count_as_broken_only_if_unavailable_all_day(result):
    free_stands_by_time = {
        "01 08": 13,
        "01 09": 14,
        "05 08": 12,
        "06 08": 15,
        "06 09": 11,
        "07 08": 14,
    }
    rows = [
        make_snapshot(f"2016-08-{time}", available_bike_stands=n)
        for time, n in free_stands_by_time.items()
    ]
    assert result(network.station_broken_stands, rows) == [
        (1, on("2016-08-01"), 1, on("2016-08-01")),
        (1, on("2016-08-05"), 3, on("2016-08-01")),
        (1, on("2016-08-07"), 1, on("2016-08-07")),
    ]
