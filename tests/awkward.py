"""A small synthetic dataset of edge cases, including deliberately malformed text."""

from __future__ import annotations

import datetime as dt
import math
import random

from sparecast.operators.quote_feed import HEADER
from sparecast.sources.schemas import DEMAND_COUNTS, FORECAST_COLUMNS, SCHEMAS
from tests.tables import (
    demand_row,
    format_fixed_width,
    month,
    prediction_row,
    report_row,
)

# These two sort one way by code point and the other way in UTF-16.
WIDE_CHAR_PARTS = ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{WRENCH}"]
EDGE_CASE_PARTS = [
    "007",
    "7",
    "12E45",
    "ab",
    "AB",
    " AB",
    "",
    "Ø1",
    'A,"B"',
    *WIDE_CHAR_PARTS,
]
PARTS = [*EDGE_CASE_PARTS, *(f"P{number:02d}" for number in range(14))]
HOT_PART = "HOT"
FAMILIES = [
    "A3 Family",
    "747 Family",
    "A777",
    "E-Jet",
    "ERJ",
    "Glider",
    "glider",
    "",
    *(f"F{n}" for n in range(16)),
]

QUOTE_WIDTHS = (14, 25, 10, 10)
REPAIR_WIDTHS = (14, 25, 15, 15, 10)
PUBLISHED_WIDTHS = (14, 25, 25, 25, 10)
SUGGESTED_WIDTHS = (14, 25, 45, 45)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "demand_detail": _make_demand_rows(rng),
        "pn_assignments": _make_catalog_rows(rng),
        "market_quotes": _make_quote_rows(rng),
        "quote_csv_lines": _make_feed_rows(),
        "fleet_register": _make_register_rows(rng),
        "model_predictions": _make_prediction_rows(rng),
        "sweep_trials": _make_trial_rows(rng),
        "market_reports": _make_report_rows(),
        "app_family_map": [
            {"app_code": code, "aircraft_family": family}
            for code, family in (
                ("A3", "A3 Family"),
                ("A3X", "A3 Family"),
                ("747", "747 Family"),
                ("ZZ", "No Fleet"),
            )
        ],
        "major_families": [
            {"aircraft_family": family}
            for family in (*FAMILIES[:6], "F1", "F2", "No Fleet")
        ],
    }


def _make_random_rows(rng: random.Random, rows: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(rows)
    ]


def _make_demand_rows(rng: random.Random) -> list[dict]:
    def make_row(pn: str | None, index: int, counts: list) -> dict:
        row = demand_row(
            pn, index, **{name: rng.choice(counts) for name in DEMAND_COUNTS}
        )
        row["provided_pn"] = rng.choice([pn, pn, pn, f"{pn}-1", None, "SHARED"])
        row["description"] = rng.choice(["VALVE", "VALVE", "valve", "", None])
        row["loaded_at"] += dt.timedelta(
            days=rng.choice([0, 0, 0, 31, 200]), hours=rng.choice([-6, 0])
        )
        return row

    rows = []
    for pn in [*PARTS, None]:
        counts = rng.choice(
            [[4, 5, 6], [0, 0, 0, 1, 30, None], [1, 1, 1, 40], [0, 1, 2, 3, None]]
        )
        density = rng.choice([0.3, 0.9, 1.0])
        rows += [
            make_row(pn, index, counts)
            for index in range(rng.randint(-2, 40), 59)
            if rng.random() < density
        ]
    rows += [
        make_row(HOT_PART, rng.randint(50, 58), [0, 1, 2])
        for _ in range(len(rows) // 2)
    ]
    rows += [
        make_row("NULLS", 3, [None]),
        make_row("NULLS", 9, [None]),
        make_row("ONCE", 58, [5]),
        make_row("ZERO", 1, [0]),
    ]
    rows += [
        make_row("HUGE", index, [3_000_000_000, 3_000_000_001]) for index in (5, 6, 7)
    ]
    rows += [
        {**make_row(pn, 4, [2]), "part_date": None} for pn in ("UNDATED", "007", None)
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_catalog_rows(rng: random.Random) -> list[dict]:
    codes = {
        "type_code": ["OTHER", "OTHER", "Other", "RTB", "EXD", "", " RTB", None],
        "app_code": [
            "_",
            "CR",
            "cr",
            None,
            "A3",
            "A3X",
            "747",
            "ZZ",
            'B\\4 "x", y',
            "a\r\nb",
            "É",
        ],
    }
    single_assignments = [
        ("P10", "OTHER", "_"),
        ("P11", None, None),
        ("P12", "RTB", "ZZ"),
        ("ONCE", "RTB", ""),
    ]
    return [
        *_make_random_rows(
            rng, 70, pn=[*PARTS[:19], "ELSEWHERE", "UNDATED", None], **codes
        ),
        *_make_random_rows(rng, 40, pn=[HOT_PART], **codes),
        *(
            dict(zip(SCHEMAS["pn_assignments"].names, row))
            for row in single_assignments * 2
        ),
    ]


def _make_quote_rows(rng: random.Random) -> list[dict]:
    bad_months = [
        "2024-13",
        "2024-00",
        "03/2024",
        "2024-03-01",
        "2024-3",
        " 2024-03",
        "2024-03\n",
        "",
        None,
    ]
    quantities = [0, 1, 5, None, None]
    return _make_random_rows(
        rng,
        400,
        pn=[
            *PARTS[:6],
            "007-1",
            "SHARED",
            "None-1",
            "UNDATED",
            "NOBODY",
            HOT_PART,
            None,
        ],
        month_text=[
            *(
                f"{month(index):%Y-%m}"
                for index in (-9, -2, 1, 30, 44, 50, 51, 57, 58, 59)
            ),
            *bad_months,
        ],
        qty_requested=quantities,
        qty_quoted=quantities,
        stock_ready=quantities,
        stock_not_ready=quantities,
    )


def _make_feed_rows() -> list[dict]:
    lines = [
        HEADER,
        "007,2024-01,1,2,3,4",
        "007,2024-01,1,2,3,4",
        '"A,""B""",2024-12,"5",,"",-7',
        " Ø ,2024-02,007,9223372036854775807,-9223372036854775808,-0",
        '"""",2024-02,,,,',
        "",
        HEADER,
        HEADER.lower(),
        " ",
        "A;2024-01;1;2;3;4",
        "A,2024-01,1,2,3",
        "A,2024-01,1,2,3,4,",
        '"A,2024-01,1,2,3,4',
        'A"B,2024-01,1,2,3,4',
        '"A"B,2024-01,1,2,3,4',
        ",2024-13,x,,,",
        '"",2024-01,1,2,3,4',
        "A,2024-1,x,,,",
        "A,2024-01 ,1,2,3,4",
        *(
            f"A,2024-01,1,2,3,{bad}"
            for bad in (
                "2 EA",
                "1.5",
                "+1",
                " 1",
                "-",
                "9223372036854775808",
                "4\r",
                "٣",
            )
        ),
    ]
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name in ("first.csv", "second.csv")
        for line_no, line in enumerate(lines, 1)
    ]


def _make_register_rows(rng: random.Random) -> list[dict]:
    dates = [
        "2004-02-29",
        "2011-06-30 00:00:00",
        "\t2019-12-31T08:15",
        "2019-02-30",
        "0000-00-00",
        "2019",
        "TBA",
        None,
    ]
    companies = [
        "North Air",
        "north air",
        "North Air ",
        "",
        "South",
        "East",
        "West",
        None,
    ]
    aircraft = _make_random_rows(
        rng,
        500,
        aircraft_family=[*FAMILIES, *["A3 Family"] * 12, None],
        build_year=[
            "1990",
            "2004",
            "2004.0",
            " 2011\xa0",
            "+2018",
            "2026",
            "2027",
            "TBC",
            "NaN",
            "2e3",
            None,
        ],
        search_age=[
            "0",
            "8",
            "15",
            "20",
            "25",
            "30",
            "14.99",
            "22.0001",
            "22.0002",
            "-0.5",
            "12 yrs",
            "NaN",
            None,
        ],
        country=["X", "x", "Y", None],
        category=[
            "Commercial Operator",
            "COMMERCIAL OPERATOR\t",
            "Government/Military",
            "Non-Commercial Operator",
            None,
        ],
        current_operator=companies,
        current_owner=companies,
        ownership_type=[
            "Owned",
            "\xa0owned",
            "Jointly Owned",
            "Leased",
            "Sale and Leaseback",
            None,
        ],
        lease_type=["Operating Lease", "FINANCE LEASE", "", None],
        lease_start=dates,
        order_date=dates,
    )
    for row in aircraft:
        if row["aircraft_family"] in ("747 Family", "ERJ", "F1", "F3"):
            row.update(category="Commercial Operator", ownership_type="Owned")
    aircraft += [
        {"aircraft_family": "Bare", "build_year": "2000"},
        {"aircraft_family": "Unbuilt"},
    ]
    return [
        {"aircraft_id": aircraft_id, **row} for aircraft_id, row in enumerate(aircraft)
    ]


def _make_prediction_rows(rng: random.Random) -> list[dict]:
    rows = []
    for pn in [*PARTS[:18], HOT_PART, "NO DEMAND"]:
        for index in range(rng.randint(40, 56), 60):
            dataset = "Test" if index > 55 else "Validation" if index > 52 else "Train"
            a, b = (round(rng.uniform(-1, 8), 3) for _ in "ab")
            row = prediction_row(
                pn, index, dataset, float(rng.choice([0, 0, 1, 2, 5, 9])), a, b
            )
            edge_case_overrides = [
                {
                    rng.choice(["actual", *FORECAST_COLUMNS]): rng.choice(
                        [None, math.nan, math.inf, -math.inf]
                    )
                },
                {"a_q25": 7.3, "a_q75": -0.4, "b_q10": 9.1, "b_q90": -3.7},
                {"a_q10": row["actual"], "b_q75": row["actual"]},
                {"actual": 0.0, **dict.fromkeys(FORECAST_COLUMNS, 0.0)},
            ]
            if rng.random() < 0.9:
                rows.append({**row, **rng.choice([*edge_case_overrides, *[{}] * 6])})
    return rows


def _make_trial_rows(rng: random.Random) -> list[dict]:
    param_grid = {
        "d_model": [64, 128],
        "nhead": [4, 8],
        "num_layers": [2],
        "lr": [0.01, 0.001],
        "dropout": [0.1],
    }
    invalid_maes = [None, math.nan, math.inf, -math.inf]
    maes = [1.5, 2, 3, *invalid_maes]
    trials = [
        *_make_random_rows(
            rng,
            60,
            sweep_id=[1, 2, 3],
            search_method=["Grid", "grid"],
            val_mae=maes,
            **param_grid,
        ),
        *_make_random_rows(
            rng,
            6,
            sweep_id=[3, 4],
            search_method=["Broken"],
            val_mae=invalid_maes,
            **param_grid,
        ),
    ]
    rng.shuffle(trials)
    return [{"trial_id": trial_id, **row} for trial_id, row in enumerate(trials)]


def _make_report_rows() -> list[dict]:
    table = [
        "Month\t08/25\t 09/25 \t13/25\t11/25\t12 Mo. Avg.",
        "Unheaded\t1\t2",
        "Part Number Inquiries",
        "End User",
        "Companies\t1\t2\t3\t4\t2.50",
        "Companies\t5.9\tN/A\t7\t8\t6.00\t99",
        "Total Inquiries\t1e3\t",
        "Non End User ",
        " Companies \t-2\t 3 \t4\t5",
        "Inventory Availability",
        "Total Sources\t1\t1\t1\t3\t1.50",
        "Overhaul Inquiries",
        "Companies\t6\t6\t6\t6",
        "Non End User",
        "Total Inquiries\t7\t7\t7\t7",
        "Overhaul Capability",
        "Total Sources\t9\t9\t9\t9\t9.00",
    ]
    sections = [
        " \t",
        "QuoteHistory ",
        "header",
        *[
            format_fixed_width(
                QUOTE_WIDTHS, "02/29/24", "VALVE,  MAIN", "2", "SV", "120.5/ea"
            )
        ]
        * 2,
        format_fixed_width(
            QUOTE_WIDTHS, "02/30/24", "\N{WRENCH} É", "1.5", "", "CALL/ Each/2"
        ),
        format_fixed_width(QUOTE_WIDTHS, "1/2/24", "", "9999999999", "OH", "15"),
        "cut",
        "",
        "MROHistory",
        "header",
        format_fixed_width(
            REPAIR_WIDTHS, "12/31/99", "Pump", "rp", "280", "12.5", "31"
        ),
        format_fixed_width(REPAIR_WIDTHS, "", "Pump", "", "1,200", "", "3.5"),
        "",
        "Published Prices",
        "header",
        format_fixed_width(
            PUBLISHED_WIDTHS,
            "01/05/14",
            "MAKER",
            "Val\rve",
            "Rate card",
            "NE",
            "1539.92/",
        ),
        "",
        "Other Suggested Prices",
        "header",
        format_fixed_width(
            SUGGESTED_WIDTHS, "07/27/25", "", "VALVE", "28 V; 0.4 KG", "/EA"
        ),
    ]
    full_report = [*table, *sections]
    return [
        report_row("old/007.txt", 1, ["Part Number - 007", *table[:5]]),
        report_row("a/007.txt", 9, ["Part Number - 007", *table]),
        report_row(
            "b/007.txt", 9, ["Part Number - 007", *full_report, "", "-" * 80, ""]
        ),
        report_row(
            "misnamed.txt", 2, ["Part Number -  P03\t", *full_report], end="\r\n"
        ),
        report_row("new.txt", 3, ["Part Number - ONLY REPORTED", *table]),
        report_row("bare.txt", 3, ["Part Number - P04"]),
        report_row(
            "titles.txt",
            3,
            [
                "Part Number - P05",
                table[0],
                "",
                "QuoteHistory",
                "",
                "stray",
                "",
                "MROHistory",
            ],
        ),
        report_row(
            "minus.txt",
            3,
            ["Part Number - P06", *table[:5], table[9], "Total Sources\t1\t1\t1\t-1"],
        ),
        report_row("empty.txt", 4, [""]),
        report_row("error.txt", 4, ["Download stopped.", "Part Number - 007"]),
        report_row("nameless.txt", 4, ["Part Number - ", *table], end="\r\n"),
    ]
