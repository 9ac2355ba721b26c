"""A small set of test tables covering many edge cases.

All data is synthetic, and much of it is deliberately dirty: duplicates, ties, late-arriving rows,
gaps of exactly 90 minutes, stations on the antimeridian and at the pole, and malformed lines.
"""

import calendar
import datetime
import random

from tests.samples import (
    CALENDAR_HEADER,
    at,
    make_day_cells,
    make_file_lines,
    oid,
    make_page,
    record,
    make_snapshot,
    make_trip,
)

# Contract, country, company and centre coordinates of each town.
TOWNS = (
    ("Paris", "France", "VÃ©loCitÃ© Nord", 48.85, 2.35),
    ("Paris ", "France", "VéloCité Nord", 48.85, 2.35),
    ("Dateline", "Oceania", "GÃ¶teborg VÃ©lÃ´", -16.8, 179.999),
    ("Meridian", None, "CyclÃ¨te", 0.001, -0.001),
    ("Pole", "Arctica", None, 89.992, 10.0),
)
SITES = ("07149", "07150", "00042", "7149")

# Polling starts before the study week, a month boundary, a DST transition and the last Sunday.
PERIOD_STARTS = (
    "2016-08-23 20:00",
    "2016-08-27 06:00",
    "2016-08-30 12:00",
    "2016-09-30 08:00",
)
LAST_PERIOD_START = "2016-10-29 20:00"
POLL_GAPS_SECONDS = (0, 1200, 1800, 3600, 3600, 3600, 3600, 5400, 5400.000001, 14_400)

BAD_SNAPSHOT_VALUES = {
    "address": ("", 'a;b "c"\nd\\', None),
    "available_bike_stands": (None, -1, 0),
    "available_bikes": (None, -2, 99),
    "banking": (None,),
    "bike_stands": (None, 0, 25),
    "bonus": (None, True),
    "collect_time": (
        None,
        "",
        "2016-08-24 10:00:00",
        "2016-08-24T10:00:00.5",
        "2016-02-30 10:00:00.5",
        "2016-08-24 24:00:00.0",
        "2016-08-24 10:00:00.1234567",
        "2016-08-24 10:00:00.5\n",
        "2016-03-27 02:30:00.5",
    ),
    "contract_name": (None, "PARIS", ""),
    "last_update": (None, "", "-5", "9999999999999", "12345678901234", "0"),
    "lat": (None, 91.0, 0.0),
    "lng": (None, -181.0),
    "name": (None, "", "RENAMED; "),
    "number": (None, -7),
    "status": (None, "open", "CLOSED"),
}
BAD_NUMBERS = ("mq", "", "1,5", '"2.0"', " 3.5 ", "1e1", "+.5", "NaN", "1d", "-")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    snapshots = _make_snapshots(rng)
    return {
        "station_snapshots": snapshots,
        "station_dump_lines": _make_dump_lines(rng, snapshots),
        "weather_sites": _make_sites(),
        "weather_lines": _make_weather_lines(rng),
        "calendar_lines": _make_calendar_lines(rng),
        "calendar_pages": _make_calendar_pages(rng),
        "station_trips": _make_trips(rng),
        "depot_trucks": [],
    }


def _make_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for contract, country, company, lat, lng in TOWNS:
        times = _make_poll_times(rng)
        for number in range(1, 9):
            # Stations 7 and 8 share the same coordinates.
            lat_offset, lng_offset = (
                0.001 * rng.randint(-7, 7) if number < 7 else 0 for _ in range(2)
            )
            station = {
                "contract_name": contract,
                "country": country,
                "company": company,
                "number": number,
                "name": f"{number:05d} - PLACE",
                "banking": number == 2,
                "lat": lat + lat_offset,
                "lng": (lng + lng_offset * (9000 if lat > 89 else 1) + 180) % 360 - 180,
            }
            rows += _make_polls(rng, times, station)

    rows.sort(key=lambda row: (rng.random() < 0.05, row["collect_time"]))
    for arrival_index, row in enumerate(rows):
        row["_id"] = oid(
            arrival_index, prefix=f"{0x579 + arrival_index * 6 // len(rows):x}"
        )
        if rng.random() < 0.15:
            column = rng.choice(list(BAD_SNAPSHOT_VALUES))
            row[column] = rng.choice(BAD_SNAPSHOT_VALUES[column])
    return rows + rng.sample(rows, 200) + [rows[100]] * 300


def _make_poll_times(rng: random.Random) -> list[datetime.datetime]:
    times = []
    for start in (*PERIOD_STARTS, LAST_PERIOD_START):
        times.append(at(start))
        for _ in range(28):
            times.append(
                times[-1] + datetime.timedelta(seconds=rng.choice(POLL_GAPS_SECONDS))
            )
    return times


def _make_polls(
    rng: random.Random, times: list[datetime.datetime], station: dict
) -> list[dict]:
    polls = []
    bikes = 10
    is_open = True
    updated_at = times[0]
    for time in times:
        is_open ^= rng.random() < (0.03 if is_open else 0.4)
        delta = rng.choice((-12, -8, -3, -1, 0, 0, 0, 1, 3, 8, 12))
        bikes = min(max(bikes + delta, 0), 20)
        updated_at = (
            time - datetime.timedelta(seconds=rng.randint(-5, 300))
            if delta
            else updated_at
        )
        state = {
            "status": "OPEN" if is_open else "CLOSED",
            "available_bikes": bikes * is_open,
            "available_bike_stands": max(20 - bikes - station["number"] % 3, 0)
            * is_open,
            "last_update": str(
                int(updated_at.replace(tzinfo=datetime.UTC).timestamp() * 1000)
            ),
        }
        if rng.random() < 0.9:
            polls.append(make_snapshot(time, **station, **state))
    return polls


def _make_dump_lines(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    def make_line() -> str:
        row = rng.choice(snapshots[:300]) | rng.choice(
            [
                {},
                {"_id": oid(rng.randrange(40), prefix="590")},
                {"_id": None},
                {"available_bikes": "n/a", "banking": "yes"},
                {"lat": "48.5", "lng": "east"},
                {
                    "extra": {
                        "tags": [1, {"a": 2}],
                        "deep": {"x": -1e3},
                        'q"2:': 'say "1": ',
                    }
                },
                {"Status": 3.5},
            ]
        )
        text = record(
            row, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        malformed = [
            text[:-9],
            f"{text} x",
            text + text,
            f"[{text}]",
            "",
            "  ",
            "INFO up",
            "7",
            "{}",
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else f" {text}"

    return make_file_lines(
        {
            f"export {week}/w{week}.json": [make_line() for _ in range(70)]
            for week in "1234"
        }
    )


def _make_sites() -> list[dict]:
    sites = (
        ("07149", "Paris", 48.72, 2.38),
        ("07150", "Paris", 48.72, 2.38),
        ("00042", "Dateline", -16.7, -179.9),
        ("00043", "Meridian", 0.0, 0.0),
        ("00044", None, 89.9, -170.0),
        ("00045", "Elsewhere", None, None),
    )
    return [dict(zip(("numer_sta", "city", "lat", "lng"), site)) for site in sites]


def _make_weather_lines(rng: random.Random) -> list[dict]:
    headers = {
        "a/08.csv": "numer_sta;date;ff;t;u;rr1;rr3;rr6;rr12;rr24;",
        "a/09.csv": "date;pmer;numer_sta;u;t;t;ff;rr24;rr12;rr6;rr3;rr1",
        "b/10 (2).csv": "numer_sta;date;t;u;rr3",
        "b/late=1%.csv": "rr3;t;u;ff;date;numer_sta;",
    }
    files = {name: [header] for name, header in headers.items()}
    for start in (*PERIOD_STARTS, LAST_PERIOD_START):
        for _ in range(160):
            hours = 3 * rng.randrange(20) + rng.choice((0, 0, 0, 0, 1, 1.5))
            time = at(start).replace(hour=0) + datetime.timedelta(hours=hours)
            values = {
                "numer_sta": rng.choice((*SITES, *SITES, *SITES, "")),
                "date": f"{time:%Y%m%d%H%M%S}",
                "t": f"{rng.uniform(268, 303):.2f}",
                "u": str(rng.randint(20, 104)),
            }
            name = rng.choice(list(headers))
            fields = [
                values.get(field, rng.choice(("0.0", "0.0", "-0.1", "1.2", "4")))
                for field in headers[name].split(";")
            ]
            if rng.random() < 0.3:
                bad_value = rng.choice(
                    (*BAD_NUMBERS, "20160231000000", "2016080100", "07149")
                )
                fields[rng.randrange(len(fields))] = bad_value
            line = ";".join(fields)
            anomalies = [
                [line, line],
                [";".join(fields[:3])],
                [f"{line};9;9"],
                [""],
                [headers[name]],
            ]
            files[name] += rng.choice(anomalies) if rng.random() < 0.15 else [line]
    rows = make_file_lines(
        files | {"c/bare.csv": [headers["a/08.csv"]], "c/other.csv": ["x;y", "1;2"]}
    )
    return [row | {"line_no": row["line_no"] + 4} for row in reversed(rows)]


def _make_calendar_lines(rng: random.Random) -> list[dict]:
    def make_entry() -> str:
        day = at(rng.choice((*PERIOD_STARTS, LAST_PERIOD_START))) + datetime.timedelta(
            rng.randrange(5)
        )
        date = rng.choice([f"{day:%Y-%m-%d}"] * 9 + ["", "2016-09-31", "2016-8-24"])
        label = rng.choice(("Rain", "Clear", "Clear", "rain", ""))
        measurements = [
            rng.choice(("21.5", "12", "0.0", "-3", "T", "")) for _ in range(3)
        ]
        full_line = ";".join([date, label, *measurements])
        return rng.choice([full_line] * 9 + [date, "", CALENDAR_HEADER])

    files = {
        site: [CALENDAR_HEADER, *(make_entry() for _ in range(80))]
        for site in (*SITES, "99999")
    }
    return make_file_lines(files, key="numer_sta")


def _make_calendar_pages(rng: random.Random) -> list[dict]:
    def make_days(count: int) -> list[str]:
        return [
            make_day_cells(
                rng.choice(("Rain", "Fog &amp; Mist", "a;b", "")),
                high=rng.choice(("25&deg;", "7&#176;", "-", "-2°")),
                rain=rng.choice(("0.00", "1 2.5", "T")),
            )
            for _ in range(count)
        ]

    pages = []
    for page_id in rng.sample(range(1000), 48):
        month = rng.choice((2, 8, 9, 10))
        cells = make_days(
            calendar.monthrange(2016, month)[1] + rng.choice((0, 0, 0, 0, -1, 2))
        )
        fetch_date = rng.choice(("2016-11-01", "2016-11-02"))
        row = make_page(
            page_id, f"2016/{month}", cells, rng.choice(SITES[:2]), fetch_date
        )
        html = row["html"]
        corruptions = [
            {"html": None},
            {"html": ""},
            {"html": html[: html.index("</td>", 3000)]},
            {
                "html": html.replace(
                    "<table>", f"<table><!-- {make_day_cells('Hail')} -->"
                )
            },
            {"html": html.replace("\n  Rain\n  ", "Rain", 1)},
            {
                "html": html.replace(
                    'class="values precip"', 'class="values precip x"', 1
                )
            },
            {"url": "https://weather.example/history/07149/2016/13/1/month.html"},
        ]
        pages.append(row | (rng.choice(corruptions) if rng.random() < 0.4 else {}))
    return pages


def _make_trips(rng: random.Random) -> list[dict]:
    station_numbers = (None, *range(1, 11))
    contracts = (None, *(town[0] for town in TOWNS))
    corruptions = ({}, {}, {}, {"started_at": None}, {"ended_at": None})
    trips = [
        make_trip(
            n, *rng.choices(station_numbers, k=2), contract_name=rng.choice(contracts)
        )
        | rng.choice(corruptions)
        for n in range(400)
    ]
    return trips + trips[:50]
