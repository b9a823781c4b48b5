"""Generate a small synthetic station network with every edge case the table schemas allow."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.building import add_row_numbers, make_station

EDGE_CASE_TEMPS = [
    None,
    "",
    " ",
    "n/a",
    "nan",
    "inf",
    "12,5",
    "45.3°",
    "9999.9",
    "150",
    "-150",
    "150.1",
]
EDGE_CASE_TEMPS += [" 61.5 ", "+5.0", "5.0", "4.5e1", "7d", ".5", "-0.0", "0", "32"]
NON_FINITE = ["NaN", "Infinity", "-Infinity", "1e999"]
EDGE_CASE_COUNTS = [
    None,
    "",
    "--",
    "0",
    "-0.0",
    "-24",
    "0.5",
    "24.5",
    "2e1",
    " 8 ",
    "infinity",
]
EDGE_CASE_DATES = [
    "20071305",
    "20070230",
    "20070229",
    "20080229",
    "200805",
    "2006-03-04",
    "20070100",
]
EDGE_CASE_DATES += [
    "+2007011",
    "200701011",
    "abcd03",
    "19000229",
    "２００７０１０１",
    "20121231",
]
TRUNCATED_DATES = ["", "2007", "20071", " 2007010"]

SITES = [(f"{number:06d}", "99999") for number in range(1, 9)]
SITES += [
    ("999999", "00001"),
    ("999999", "00002"),
    ("1", "00001"),
    ("", ""),
    ("Ä9", "7"),
]
STATES = ["A", "A1", "A ", "a", "Å", "B:C", "𝔸", "Ｚ", "", None]
COUNTRIES = ["US"] * 8 + ["us", " US", "X/A", "", None]
POSITIONS = [
    (40.0, -100.0),
    (40.0, -100.0),
    (90.0, 0.0),
    (90.0, 77.0),
    (-90.0, 5.0),
    (-0.0, 0.0),
]
POSITIONS += [(0.0, -0.0), (51.0, 180.0), (51.0, -180.0), (51.0, 179.9), (None, 3.0)]
POSITIONS += [(math.nan, 3.0), (-99.999, -999.999), (40.000001, -100.0)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of all input tables, in shuffled order."""
    rng = random.Random(seed)
    readings = _make_readings(rng)
    tables = {
        "readings": readings,
        "stations": _stations(rng),
        "reading_lines": _make_reading_lines(rng),
        "station_lines": _make_station_lines(),
        "reading_feed": _make_feed(rng),
        "station_updates": _make_updates(rng),
        "reading_reviews": add_row_numbers(
            (
                rng.choice(readings)[0] + rng.choice([0, 0, 1]),
                rng.choice([True, False, None]),
            )
            for _ in range(300)
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_reading(
    rng: random.Random, site: tuple, day: date, edge_case_rate: float = 0.03
) -> tuple:
    seasonal_temp = 50 - 25 * math.cos(day.timetuple().tm_yday / 58) + SITES.index(site)
    anomaly = 8 * math.sin(day.toordinal() / 3) + rng.gauss(0, 2)
    values = [
        f"{day:%Y%m%d}",
        f"{seasonal_temp + anomaly:.1f}",
        str(rng.randint(1, 24)),
    ]
    non_finite = NON_FINITE if day.month == 6 else []
    for index, edge_cases in enumerate(
        [
            EDGE_CASE_DATES + TRUNCATED_DATES,
            EDGE_CASE_TEMPS + non_finite,
            EDGE_CASE_COUNTS,
        ]
    ):
        if rng.random() < edge_case_rate:
            values[index] = rng.choice(edge_cases)
    return *site, *values


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for index, site in enumerate(SITES):
        start = date(2007, 11, 1) + timedelta(rng.randrange(40))
        days = 30 if index % 4 == 3 else 620
        rows += [_make_reading(rng, site, start + timedelta(n)) for n in range(days)]
    rows += [
        (*SITES[0], f"2008010{n}", temp, "4")
        for n, temp in enumerate(["0", "-0.0"] * 3, 1)
    ]
    rows += [
        (*SITES[1], f"200803{n}", temp, "4")
        for n, temp in enumerate(["5.0", "+5"] * 2, 10)
    ]
    rows += rng.sample(rows, 200)
    rows += [(*SITES[2], f"200807{n}", f"2{n % 7}.5", "4") for n in range(10, 16)]
    rows += [
        (station_id, "0", "20080101", "5", "4")
        for station_id in ("02", "0", "0T1", "X")
    ]
    rows += [
        _make_reading(rng, rng.choice(SITES), date(2008, 5, 5), 0.3) for _ in range(100)
    ]
    # Use one station per edge-case value so that each value is also a station's latest reading.
    for index, temp in enumerate(EDGE_CASE_TEMPS + NON_FINITE):
        rows.append((f"T{index}", "0", f"2008{index % 12 + 1:02d}01", temp, "4"))
    for index, count in enumerate(EDGE_CASE_COUNTS):
        rows.append((f"C{index}", "0", f"2008{index % 12 + 1:02d}01", "-5", count))
    for index, day in enumerate(EDGE_CASE_DATES + TRUNCATED_DATES):
        rows.append((f"D{index}", "0", day, "50", "4"))
    return [(3 * seq - 100, *row) for seq, row in enumerate(rows)]


def _make_listing(rng: random.Random, site: tuple) -> tuple:
    random_position = rng.uniform(-90, 90), rng.uniform(-180, 180)
    position = rng.choice([rng.choice(POSITIONS), random_position])
    elevation = rng.choice([None, -999.9, math.nan, 0.0, 1200.0])
    state = rng.choice(STATES)
    country = rng.choice(COUNTRIES)
    return make_station(site[0], state, site[1], country, position, elevation)


def _stations(rng: random.Random) -> list[tuple]:
    rows = [
        make_station(
            site[0], STATES[n % 2], site[1], position=(-89.0 + n / 100, -100.0)
        )
        for n, site in enumerate(SITES[1:])
    ]
    ids = [f"{prefix}{index}" for prefix in "TCD" for index in range(26)] + [
        "",
        "999999",
    ] * 3
    wbans = ["0", "", "99999", "99999", "T1", *map(str, range(40))]
    rows += [
        _make_listing(rng, (station_id, rng.choice(wbans))) for station_id in ids * 2
    ]
    rows += [_make_listing(rng, site) for site in SITES[5:]]
    return rows + rng.sample(rows, 20)


def _make_updates(rng: random.Random) -> list[tuple]:
    operations = ["upsert"] * 5 + ["delete", "delete", "UPSERT", "move"]
    days = [date(2007, 12, 1) + timedelta(23 * n) for n in range(20)]
    sites = SITES[::2] + [("new", "1"), ("T1", "0")]
    return add_row_numbers(
        (
            rng.choice(days),
            rng.choice(operations),
            *_make_listing(rng, rng.choice(sites)),
        )
        for _ in range(150)
    )


def _make_feed(rng: random.Random) -> list[tuple]:
    start = datetime(2010, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(500):
        # Day-aligned timestamps produce ties and gaps of exactly 72 hours.
        received_at = start + timedelta(
            rng.randrange(90), microseconds=rng.choice([0, 0, 1, -1])
        )
        day = received_at.date() - timedelta(rng.choice([1, 1, 1, 2, 0, -3, 30, 600]))
        rows.append((received_at, *_make_reading(rng, rng.choice(SITES), day, 0.1)))
    rows = add_row_numbers(rows)
    return rows + rng.choices(rows, k=100)


def _make_reading_lines(rng: random.Random) -> list[tuple]:
    def make_lines(year: int, edge_case_dates: list[str]) -> list[str]:
        lines = ["STN--- WBAN YEARMODA TEMP COUNT", f"1 0 {year}0101 1 1 see STN"]
        for _ in range(60):
            day = rng.choice(
                [f"{year}{rng.randint(1, 12):02d}15"] * 20 + edge_case_dates
            )
            temp = rng.choice(
                ["41.5", "-3", "70.25", "x", "NaN", "nan", "9999.9", "1e2"]
            )
            count = rng.choice(["4", "4", "-4", "0", "?"])
            delimiter = rng.choice([" ", "\t", " \x0b\x0c"])
            suffix = rng.choice(["", " ", " stn"])
            lines.append(
                delimiter.join([str(rng.randrange(25)), "0", day, temp, count]) + suffix
            )
        return lines

    malformed = [
        "",
        " ",
        "3 0 20100101 5",
        "3 0 20100101 5 ",
        "3 0 20101 5 4",
        " 3 0 20100101 5 4",
    ]
    malformed += [
        " 3 200001 20100101 5 4",
        "3 0 20100101 5 4",
        "4 0 20100101 5 4 " + "é" * 9000,
    ]
    files = {f"{year}.txt": make_lines(year, []) for year in range(2006, 2010)}
    files["2010 [late] 100%.txt"] = make_lines(2010, EDGE_CASE_DATES)[:20] + malformed
    files["_ré=send{1}.txt"] = make_lines(2011, EDGE_CASE_DATES)[:8]
    files["headers.txt"] = ["STN"]
    return [
        (name, 2 * n - 5, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]


def _make_station_lines() -> list[tuple]:
    lines = [
        f'"{number}","0","N","US","{("A", "A1", "Å")[number % 3]}"'
        for number in range(30)
    ]
    lines += [
        '"USAF","WBAN","NAME","CTRY","ST"',
        "1,0,USAF BASE,US,A",
        "1,0,N,US,A\tUSAF",
        "",
    ]
    lines += [
        "1,0,N,US",
        "1,0,N,US,",
        '1,0,N,US,""',
        "1,0,N,US,,,",
        "1,0,N,US,,5",
        ",,,,,",
    ]
    lines += [
        '"2","0","N, X","US","A"',
        '"2","0","N,US","XA","B"',
        '"2","0","N\tX","US","A"',
    ]
    lines += [
        '"3","0","N","US","A""B"',
        '3,0,N"X,US,A',
        '"3","0","N"x,"US","A,B"',
        ",0,N,US,A",
    ]
    lines += [
        "03,0,N,US,A",
        "3,0,N, US,A",
        "3,0,N,us,A",
        '4,0,"' + 'x"",' * 5000 + '",US,A',
    ]
    return [
        (f"stations_{n % 2}.csv", n, line) for n, line in enumerate(lines + lines[:4])
    ]
