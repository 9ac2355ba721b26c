"""Edge case tests for column functions. All text is synthetic."""

import datetime
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spokewind.functions import geo, text, times
from spokewind.stations.formatting import COMPANY_REPAIRS, repair_company
from tests.comparing import evaluate_column_function
from tests.samples import at, on


def assert_column_results(
    spark, function, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


def test_to_number_parses_only_decimal_numbers(spark):
    valid = {"2": 2.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1e2": 100.0, "1E-1": 0.1}
    invalid = [
        "mq",
        "T",
        "1,5",
        '"2.0"',
        "",
        " ",
        "-",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1\n",
        None,
    ]
    assert_column_results(spark, text.to_number, valid | dict.fromkeys(invalid))


def test_split_part_treats_separator_as_literal(spark):
    expected = {"a.|b.|c": "b", "a.|": "", "axb": None, "": None, None: None}
    assert_column_results(
        spark, lambda value: text.split_part(value, ".|", 1), expected
    )


def test_folder_names_are_path_safe_and_do_not_collide(spark):
    names = evaluate_column_function(
        spark, text.folder_name, ["a/b.csv", "a_b.csv", "a=b.csv", "é" * 500, ""]
    )
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and len(name) < 100 and not {"/", "="} & set(name)
        for name in names
    )


def test_repair_company_fixes_only_known_names(spark):
    expected = {f"{old} & {old}": f"{new} & {new}" for old, new in COMPANY_REPAIRS}
    unchanged = ["CyclÃ¨te", "le vÃ©lo", "駅前", "", None, *expected.values()]
    assert_column_results(
        spark, repair_company, expected | {name: name for name in unchanged}
    )


def test_parse_fractional_time_requires_valid_timestamp_with_fractional_seconds(spark):
    valid = [
        "2016-08-22 10:11:12.1",
        "2016-02-29 23:59:59.999999",
        "2016-03-27 02:30:00.000",
    ]
    invalid = [
        "2016-08-22 10:11:12",
        "2016-08-22 10:11:12.",
        "2016-08-22 10:11:12.1234567",
        "2016-08-22T10:11:12.1",
        "2016-8-22 10:11:12.1",
        "2015-02-29 10:11:12.1",
        "2016-08-22 24:00:00.0",
        "2016-08-22 23:59:60.0",
        "2016-08-22 10:11:12.1Z",
        " 2016-08-22 10:11:12.1",
        "2016-08-22 10:11:12.1\n",
        None,
    ]
    assert_column_results(
        spark,
        times.parse_fractional_time,
        {x: at(x) for x in valid} | dict.fromkeys(invalid),
    )


def test_parse_compact_time(spark):
    invalid = [
        "20160231000000",
        "2016080103000",
        "201608010300000",
        "20160801250000",
        "mq",
        None,
    ]
    expected = {"20160801030059": at("2016-08-01 03:00:59")} | dict.fromkeys(invalid)
    assert_column_results(spark, times.parse_compact_time, expected)


def test_parse_iso_date(spark):
    invalid = ["2016-09-31", "2016-8-1", "2016-08", "2016-08-01 00:00", "", None]
    assert_column_results(
        spark,
        times.parse_iso_date,
        {"2016-02-29": on("2016-02-29")} | dict.fromkeys(invalid),
    )


def test_parse_epoch_millis(spark):
    valid = {"0": at("1970-01-01"), "1470008423007": at("2016-07-31 23:40:23.007")}
    invalid = ["", "-1", "1.5", "14700084230070", None]
    assert_column_results(
        spark, times.parse_epoch_millis, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    "parse", [times.parse_fractional_time, times.parse_compact_time]
)
def test_strict_parsing_error_includes_invalid_value(spark, parse):
    with pytest.raises(SparkRuntimeException, match="unreadable time: soon"):
        evaluate_column_function(
            spark, lambda value: parse(value, strict=True), ["soon"]
        )


def test_weeks_run_from_monday_to_sunday(spark):
    week = [on("2016-08-22") + datetime.timedelta(days) for days in range(7)]
    assert evaluate_column_function(spark, times.weekday_name, week, "date") == [
        f"{day:%A}" for day in week
    ]
    assert (
        evaluate_column_function(spark, times.is_weekend, week, "date")
        == [False] * 5 + [True] * 2
    )
    assert (
        evaluate_column_function(spark, times.week_start, week, "date") == [week[0]] * 7
    )


def test_floor_and_ceil_preserve_times_on_interval_boundaries(spark):
    expected = {
        at("2016-08-01 10:30"): [at("2016-08-01 10:30"), at("2016-08-01 10:30")],
        at("2016-08-01 23:30:00.000001"): [
            at("2016-08-01 23:30"),
            at("2016-08-02 00:00"),
        ],
        at("1969-12-31 23:59:59"): [at("1969-12-31 23:30"), at("1970-01-01 00:00")],
    }

    def floor_and_ceil(time):
        return F.array(times.floor_time(time, 30), times.ceil_time(time, 30))

    assert_column_results(spark, floor_and_ceil, expected, "timestamp_ntz")


@pytest.mark.parametrize(
    "end, count", [("2016-11-01", 92), ("2016-08-01", 0), ("2016-07-01", 0)]
)
def test_date_series_excludes_end_date(spark, end, count):
    start = on("2016-08-01")
    series = spark.range(1).select(times.date_series(start, on(end))).first()[0]
    assert series == [start + datetime.timedelta(days) for days in range(count)]


def test_is_valid_position(spark):
    valid = [(0.0, 1.0), (90.0, -180.0)]
    invalid = [(0.0, -0.0), (90.1, 0.0), (1.0, 180.1), (None, 1.0), (math.nan, 1.0)]
    actual = evaluate_column_function(
        spark,
        lambda p: geo.is_valid_position(p[0], p[1]),
        valid + invalid,
        "array<double>",
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_distance_across_date_line_and_to_antipode(spark):
    endpoints = [
        (1.0, 2.0, 1.0, 2.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
    ]
    actual = evaluate_column_function(
        spark,
        lambda p: geo.distance_m(p[0], p[1], p[2], p[3]),
        endpoints,
        "array<double>",
    )
    assert actual == pytest.approx(
        [geo.EARTH_RADIUS_M * math.radians(x) for x in (0, 1, 180)]
    )


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cells = [(row, column) for row in range(8) for column in range(16)]
    centres = [
        ((row + 0.5) * 22.5 - 90, (column + 0.5) * 22.5 - 180) for row, column in cells
    ]
    indices = evaluate_column_function(
        spark, lambda p: geo.hilbert_index(p[0], p[1]), centres, "array<double>"
    )
    path = [cell for _, cell in sorted(zip(indices, cells))]
    steps = {
        (end[0] - start[0], (end[1] - start[1]) % 16)
        for start, end in zip(path, path[1:])
    }
    assert steps == {(1, 0), (-1, 0), (0, 1), (0, 15)}
