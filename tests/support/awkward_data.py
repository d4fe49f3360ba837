"""Generate a small edge-case dataset of unusual names, malformed values and corrupt files.

All data is synthetic, including the corrupt files and error pages.
"""

from __future__ import annotations

import csv
import gzip
import itertools
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from caseline import model
from caseline.functions.names import STANDARD_RULES
from tests.support.builders import (
    csv_text,
    feature_collection,
    make_workbook,
    write_table,
)

NUM_PART_FILES = 3
LONG_NAME = "Ä😀" * 49 + "x"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
ERROR_PAGE = "<html><body>Try again later</body></html>"

COUNTRIES = [
    *(
        "US",
        "us",
        "United States",
        "UK",
        "Ukraine",
        "Australia",
        "Mainland CHINA",
        "Dominica",
    ),
    *(
        "Korea, South",
        'The "Isles"',
        " Padded ",
        "Nonesuch",
        "None",
        "NONE",
        "NA",
        "",
        None,
    ),
    *(
        LONG_NAME,
        LONG_NAME + "a",
        LONG_NAME + "b",
        "Back\\slash",
        "Two\nlines",
        "#Hash",
        "d'Or ${x}",
    ),
]
PROVINCES = [
    *(
        None,
        None,
        "",
        "none",
        "Recovered",
        "recovered",
        "N/A",
        "North",
        "North ",
        "null",
    ),
    *(
        "Hong Kong via Taiwan",
        "hong kong",
        "Diamond Princess",
        LONG_NAME + "c",
        LONG_NAME + "d",
    ),
]
DISTRICTS = [None, None, None, "", "None", "Recovered", "Alder"]
COUNTS = [
    *map(str, range(-2, 30)),
    "28.0",
    "7.000",
    "007",
    "-0",
    "999999999999",
    "",
    "NaN",
    None,
]
BAD_COUNTS = [
    "3.5",
    "28.",
    " 4",
    "4\n",
    "+4",
    "1e3",
    "1,000",
    "1234567890123",
    "٤",
    "nan",
    "-",
]
COORDINATES = ["12.5", "-0.25", "179", "-33.333333", "NA", None]
BAD_COORDINATES = ["1234.5", ".5", "5.", "1e1", "Infinity"]
BAD_TIMES = [
    *(
        "2020-02-30 10:00:00",
        "2020-03-01 24:00:00",
        "2020-03-01T10:00:60",
        "2020-3-1 10:00:00",
    ),
    *(
        "13/1/2020 1:00",
        "3/1/020 1:00",
        "3/1/20 1:60",
        "3/1/20",
        "2020-03-01",
        " 3/1/20 1:00",
    ),
    *("2020-03-01 10:00:00\n", "0000-01-01 00:00:00", "2/29/21 0:00", "", "NA", None),
]
EXTRA_RULES = [
    (31, "country", "contains", "d'Or ${x}", "Gold $1 \\ 'Coast'"),
    (32, "state", "contains_any_case", "SAAR", "Saarland"),
]
STATES = ["Bavaria", "BAYERN", "Thuringia", "Bremen", "Bremen ", "Baden-Württemberg"]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Shuffle each table across several part files so streaming jobs receive rows out of order."""
    rng = random.Random(seed)
    tables = {
        model.NAME_RULES: [*STANDARD_RULES, *EXTRA_RULES],
        model.DAILY_REPORTS: _report_lines(rng),
        model.WIDE_FILES: _with_ids(rng, _wide_files(rng)),
        model.COUNT_WORKBOOKS: _with_ids(rng, _count_workbooks(rng)),
        model.NOWCAST_WORKBOOKS: _with_ids(rng, _nowcast_workbooks(rng)),
        model.FEATURE_FILES: _with_ids(rng, _feature_files(rng)),
        **_stored_tables(rng),
    }
    tables[model.STORED_FORECASTS] = _forecast_history(random.Random(seed), tables)
    for spec, rows in tables.items():
        shuffled = list(rows)
        rng.shuffle(shuffled)
        for part in range(NUM_PART_FILES):
            write_table(output_dir, spec, shuffled[part::NUM_PART_FILES], f"{part}")


def _forecast_history(rng, tables):
    """Build forecast runs with duplicate and conflicting rows, and null or orphaned names."""
    values = [None, float("nan"), float("inf"), -float("inf"), 0.0, -3.5, 12.25, 1e6]
    run_times = [datetime(2020, 4, day, 21) for day in (20, 21, 22)]
    rows = []
    for spec in model.SERIES_COLUMNS:
        for record in rng.sample(list(tables[spec]), 25):
            day, names = record[spec.columns.index("obs_date")], [record[0]] * 4 + [
                None,
                "Gone",
            ]
            for _ in range(6):
                row = (
                    spec.name,
                    rng.choice(names),
                    day,
                    rng.choice(values),
                    rng.choice(run_times),
                )
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _days(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(n) for n in range(num_days)]


def _with_ids(rng, files):
    """Assign non-chronological file IDs, and fetch timestamps from a small pool to create ties."""
    files = list(files)
    fetch_times = [
        datetime(2020, 4, 26, 23, 30) + timedelta(hours=11 * n) for n in range(8)
    ]
    file_ids = rng.sample(range(2**33, 2**33 + len(files)), len(files))
    return [
        (file_id, rng.choice(fetch_times), *file)
        for file_id, file in zip(file_ids, files)
    ]


def _report_lines(rng):
    def sample_value(valid, invalid):
        return rng.choice(invalid if rng.random() < 0.04 else valid)

    missing_dates = {date(2020, 3, 25), *_days(date(2020, 4, 1), 11)}
    for report_date in (
        day for day in _days(date(2020, 1, 20), 106) if day not in missing_dates
    ):
        for _ in range(40 if report_date.month == 5 else 12):
            day = report_date - timedelta(rng.choice([0, 0, 0, 1, 2, 20, -1]))
            timestamps = [
                f"{day}T23:59:59",
                f"{day} 02:30:00",
                f"{day.month}/{day.day}/2020 0:05",
            ]
            delay = timedelta(hours=rng.choice([26.5, 26.5, 30, 48, 100]))
            row = (
                report_date,
                datetime.combine(report_date, time()) + delay,
                1 if report_date < date(2020, 2, 10) or rng.random() < 0.1 else 2,
                rng.choice(COUNTRIES[:3] if rng.random() < 0.5 else COUNTRIES),
                rng.choice(PROVINCES),
                rng.choice(DISTRICTS),
                sample_value([*timestamps, f"{day:%m/%d/%y} 09:00"], BAD_TIMES),
                sample_value(COUNTS, BAD_COUNTS),
                *(sample_value(COORDINATES, BAD_COORDINATES) for _ in range(2)),
                *(sample_value(COUNTS, BAD_COUNTS) for _ in range(3)),
                rng.choice([None, None, 'Confirmed, "twice"\r\nDeaths', "é" * 5000]),
            )
            yield from [row] * rng.choice([1, 1, 1, 1, 3])


def _wide_files(rng):
    fixed_columns = ["Province/State", "Country/Region", "Lat", "Long"]

    def make_csv() -> str:
        days = rng.sample(_days(date(2020, 4, 20), 12), rng.randint(2, 10))
        locations = {
            (rng.choice(PROVINCES[3:9]), rng.choice(COUNTRIES[:14])) for _ in range(8)
        }
        locations |= {
            ("", "US"),
            (LONG_NAME + "c", LONG_NAME + "a"),
            (LONG_NAME + "d", LONG_NAME + "b"),
            (",", '""'),
        }
        rows = [fixed_columns + [f"{day.month}/{day.day}/20" for day in days]]
        for location in sorted(locations):
            coordinates = rng.choices(COORDINATES, k=2)
            rows.append([*location, *coordinates, *rng.choices(COUNTS, k=len(days))])
        column_order = list(range(len(rows[0])))
        if rng.random() < 0.5:
            rng.shuffle(column_order)
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = csv_text(
            [[row[i] for i in column_order] for row in rows], line_ending, quoting
        )
        prefix = rng.choice(["", BYTE_ORDER_MARK, "\r\n"])
        return prefix + text.removesuffix(rng.choice(["", line_ending]))

    header = ",".join(fixed_columns)
    edge_cases = [
        *(None, "", ERROR_PAGE, f"{header},1/22/20\n", f"{header}\n,US,1,2\n"),
        *(
            f"{header},1/22/20\n{line}\n"
            for line in (",US,1,2", ",US,1,2,3,4", '"a,US,1,2,3', " ")
        ),
        *(
            f"{header},1/22/20\n,US,1,2,{cell}\n"
            for cell in ("many", "3.5", '"1,2"', " 3", '"3"x')
        ),
        *(
            f"{header},{days}\n,US,1,2,3,4\n"
            for days in ("1/2/20,01/02/20", "1/2/20,2/30/20")
        ),
        f"{header},1/22/2020\n,US,1,2,3\n",
        f"{header},1/22/20\r\n,US,1,2,3\r",
        f"{header},Lat\n,US,1,2,3\n",
        f"{header},1/22/20\n,US,north,2,3\n",
        f"{header},1/22/20\n,US,1,2,3\nNA,US,1,2,4\n",
        "Province/State,Country/Region,Long,1/22/20\n,US,1,2\n",
    ]
    file_sets = [[make_csv(), make_csv(), make_csv()] for _ in range(10)] + [
        [make_csv()],
        [make_csv(), make_csv()],
    ]
    file_sets += [[body, make_csv(), make_csv()] for body in edge_cases]
    for set_id, bodies in enumerate(file_sets):
        for measure, body in zip(rng.sample(model.COUNTS, 3), bodies):
            yield set_id, measure, body


def _count_workbooks(rng):
    old_header = ["Countries and territories", "DateRep", "Cases", "Deaths"]
    new_header = ["countriesAndTerritories", "dateRep", "cases", "deaths"]
    run_date = date(2020, 4, 30)

    def make_count_workbook(header) -> bytes:
        rows = []
        for country in rng.sample(
            ["Viet_Nam", "Italy", " Italy", "A&B <c>", "NA", LONG_NAME + "a"], 4
        ):
            for day in rng.sample(_days(date(2020, 4, 18), 12), 9):
                date_cell = rng.choice(
                    [day, str(day), (day - date(1899, 12, 30)).days + 0.75]
                )
                rows.append(
                    [
                        country,
                        date_cell,
                        *rng.choices([None, "", 0, 1, 5.0, -3], k=2),
                        "x",
                    ]
                )
        rows.insert(3, [None, "", None, None, None])
        column_order = rng.sample(range(5), 5)
        padded_rows = [
            [None] * 24 + [row[i] for i in column_order]
            for row in [[*header, "Note"], *rows]
        ]
        about_rows = [[" text "], [], [None, 2.5]]
        return make_workbook(
            {"Counts": padded_rows, "About": about_rows}, rng.random() < 0.5
        )

    for day in (
        date(2020, 3, 26),
        date(2020, 3, 27),
        run_date,
        run_date,
        date(2020, 5, 1),
    ):
        for header in (old_header, new_header, [*old_header[:3], "deaths"]):
            yield day, make_count_workbook(header)
    edge_cases = [
        [old_header],
        [],
        [[], old_header],
        [old_header[:3]],
        [[*old_header, "cases"]],
        [[*old_header, 7, "Cases "], [None, None, None, None, "only a note"]],
        *(
            [old_header, ["Italy", day, 1, 1]]
            for day in (None, "2020-02-30", "4/1/2020", 1e12)
        ),
        *([old_header, ["Italy", run_date, cases, 1]] for cases in ("3", 2.5, 1e30)),
        [old_header, [7, run_date, 1, 1]],
        [
            old_header,
            [LONG_NAME + "a", run_date, 1, 1],
            [LONG_NAME + "b", str(run_date), 1, 1],
        ],
    ]
    for rows in edge_cases:
        yield run_date, make_workbook({"Counts": rows})
    for body in (None, b"", ERROR_PAGE.encode(), make_count_workbook(old_header)[:-30]):
        yield run_date, body


def _nowcast_workbooks(rng):
    def make_row(day):
        counts = rng.choices([None, *range(5, 12)], k=6)
        return [day, *counts, *rng.choices([None, 1, 0.95, 1.0000000000000002], k=6)]

    header = [f"Spalte {n}" for n in range(13)]
    day = date(2020, 4, 1)
    valid_row = [day, *range(12)]
    for area in ("Nord", "Nord", "Nord", "Nord", "nord", "Süd ", "Süd ", ""):
        rows = [header, *map(make_row, rng.sample(_days(day, 12), 9))]
        yield area, make_workbook(
            {"Notes": [["x"]], "Nowcast_R": rows}, rng.random() < 0.5
        )
    edge_cases = [
        [header],
        [[], valid_row],
        [],
        [header[:12], valid_row[:12]],
        [header, [*valid_row, 1]],
        [header, valid_row, [str(day), *valid_row[1:]]],
        [header, [None, *valid_row[1:]]],
        [header, [day, 1.5, *valid_row[2:]]],
        [header, [*valid_row[:12], "1.2"]],
    ]
    for rows in edge_cases:
        yield "Nord", make_workbook({"Nowcast_R": rows})
    for body in (None, make_workbook({"nowcast_r": [header, valid_row]})):
        yield "Nord", body


def _feature_files(rng):
    def make_state(name):
        counts = rng.choices([None, -1, 0, 40, 2**40], k=2)
        return dict(zip(("LAN_ew_GEN", "Fallzahl", "Death"), (name, *counts)))

    def make_county(name):
        return {
            "BL": name,
            "county": rng.choice(["LK A", "LK B", LONG_NAME + "uncut"]),
            "GEN": rng.choice(['Say "A", ß', "", None]),
            "BEZ": "Landkreis",
            "EWZ": rng.choice([0, 1000, None]),
            "cases": rng.choice([3, None]),
            "deaths": 0,
            "SHAPE_Area": rng.choice([12345678.5, 7, 1e22, 0.1 + 0.2]),
            "SHAPE_Length": 1.5e-7,
        }

    extras = {
        "a": {"b": {"c": True, "d": None, "e": {}}, "f": [1, {"g": 2}]},
        "A": "\\\n",
        "": 1.5,
    }
    names = ["Bayern", "BAYERN", "Thüringen", "Bremen", "Bremen ", "An der Saar", ""]
    for feed, factory, count_field in (
        ("state", make_state, "Death"),
        ("county", make_county, "deaths"),
    ):
        for _ in range(8):
            features = [
                factory(name) | rng.choice([{}, extras])
                for name in rng.sample(names, 4)
            ]
            body = feature_collection(
                *features, indent=rng.choice([None, 1]), ensure_ascii=False
            )
            yield feed, "gzip", gzip.compress(body)
            yield from [(feed, rng.choice([None, "identity"]), body)] * 3
        bayern, bremen = factory("Bayern"), factory("Bremen")
        valid_body = feature_collection(bayern)
        incomplete = {
            name: value for name, value in bremen.items() if name != count_field
        }
        edge_cases = [
            *(
                None,
                b"",
                ERROR_PAGE.encode(),
                b"[]",
                b"{}",
                b'{"features": {}}',
                b"null",
            ),
            *(
                valid_body[:-1],
                valid_body + b"}",
                valid_body + b" x",
                valid_body + b"\n",
                valid_body.replace(b'"', b"'"),
            ),
            valid_body.replace(b"Bayern", b"Bay\xff"),
            valid_body.replace(
                b'"features": [', b'"features": [7, null, {"properties": "x"}, '
            ),
            gzip.compress(valid_body),
            feature_collection(),
            feature_collection(incomplete),
            feature_collection(incomplete | {count_field.upper(): 1}),
            feature_collection(bayern, incomplete),
            feature_collection(bayern, None),
            feature_collection(bayern, factory(None)),
            feature_collection(
                bayern,
                {k: "Bavaria" if v == "Bayern" else v for k, v in bayern.items()},
            ),
            *(
                feature_collection(bayern | {count_field: invalid})
                for invalid in ("3", 3.0, True, [3], {"n": 3})
            ),
        ]
        yield from ((feed, None, body) for body in edge_cases)
        yield from (
            (feed, "gzip", body)
            for body in (None, valid_body, gzip.compress(valid_body)[:-4])
        )


def _curves(rng):
    """Yield time series indefinitely, mixing typical ones with ones that are skipped or fail to fit."""
    shapes = (
        lambda t: int(5 * 1.2**t) + rng.randint(-3, 3),
        lambda t: 50,
        lambda t: 9,
        lambda t: 17 * (t == 29),
        lambda t: 900 - 30 * t,
        lambda t: rng.randint(-40, 40),
        lambda t: 0 if t % 9 == 0 else 100 + 10 * t,
    )
    for shape in itertools.cycle(shapes):
        days = list(enumerate(_days(date(2020, 4, 1), 30)))[
            rng.choice([0, 0, 0, 9, 25]) :
        ]
        yield [(day, shape(t)) for t, day in days if t == 29 or rng.random() > 0.07]


def _stored_tables(rng):
    curves = _curves(rng)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    locations = [
        ("United States", *subregion)
        for subregion in ((None, None), ("", ""), ("North", ""))
    ]
    locations += [
        (name, rng.choice(PROVINCES), rng.choice(DISTRICTS))
        for name in [*COUNTRIES, None]
    ]
    locations += [("Vietnam", None, None), ("Itály", None, None), ("Itala", None, None)]
    reports = [
        (
            *location,
            day,
            maybe_null(3),
            maybe_null(1.5),
            rng.choice([None, -2.0]),
            value,
            value // 9,
            -1,
        )
        for location in locations
        for day, value in next(curves)
    ]
    reports += rng.sample(reports, 30)
    series = [(*row[:2], row[3], *row[5:]) for row in reports if rng.random() < 0.8]
    workbook_countries = ["Viet_Nam", "Vietnam", "Italy"]
    workbook_countries += ["ukraine", "Ukrain", "Ukraaine", "Ukriane", "u"]
    counties = [
        (state, county)
        for state in STATES[1:] + ["Hesse"]
        for county in ("LK A", "LK B")
    ]
    return {
        model.STORED_REPORTS: reports,
        model.STORED_SERIES: [row for row in series if row[2] != date(2020, 4, 5)],
        model.STORED_TOTALS: [
            (name, day, value, value // 9)
            for name in [*workbook_countries, LONG_NAME, LONG_NAME + "a"]
            for day, value in next(curves)
        ],
        model.STORED_STATES: [
            (name, day, maybe_null(value), maybe_null(2))
            for name in STATES
            for day, value in next(curves)
        ],
        model.STORED_COUNTIES: [
            (*county, day, 'Say "A", ß', "", rng.choice([None, 0, 1000, 3000]))
            + (maybe_null(value), maybe_null(1), 12345678.5, None)
            for county in counties
            for day, value in next(curves)
        ],
        model.REGION_CODES: [
            (*rng.choice([*counties, (None, "LK A"), ("Hesse", "LK A ")]), code)
            for code in rng.choices(
                ["DE111", "DE112", "DE21😀", "de111", "X", "", None], k=20
            )
        ],
    }
