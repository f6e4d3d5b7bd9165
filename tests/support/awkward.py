"""Generate a small edge-case dataset with nulls, ties, duplicates and key skew on one well.

All data is synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path
from typing import Any

from fluidledger.schema import CRITICAL_FIELDS, TITLES
from tests.support.build import (
    PREAMBLE,
    make_export_lines,
    make_disclosure_row,
    make_export_line_rows,
    format_timestamp,
    write_tables,
)

_MISSING_VALUES = [None, "", " ", "NULL", " NA ", "#N/A  N/A", "\u2003"]
_VALID_NUMBERS = [
    "10",
    "25.5",
    "0",
    "-5",
    ".5",
    "5.",
    "1e1",
    " 33.33\u00a0",
    "+3",
    "0.25",
    "100",
    "0.1",
]
_INVALID_NUMBERS = ["1,5", "1.5f", "<0.1", "Infinity", "1e999", "0x10", "1 0", "٣"]
_INVALID_DATES = [
    "00:00.0",
    "2015-11-08",
    "2015-02-30 00:00:00.0",
    "2015-11-08 24:00:00.0",
]
_KNOWN_SUPPLIERS = [
    "Vanthorp Well Services",
    "vanthorp ",
    "ISKARRA PUMPING LTD.",
    "Old Co",
    "Loop A",
]
_NEW_SUPPLIERS = [
    "Vanthorp Wel Services",
    "Procédés Inc",
    "12345",
    "Gone",
    *(f"S{n}" for n in range(12)),
]

_COLUMN_CHOICES = {
    "licensee": ["Orvanth", "côte  energy", "nULL"],
    "centre": ["Askerholt", "Askerholt\t", "Brindlemarr", "askerholt"],
    "uwi": ["U1", "U1", " U2", "U3", "U4", "U5", "u1", "U9"],
    "well_name": ['A|B "DEEP", C', "back\\slash\\", "#1 Côte", '""'],
    "number_of_stages": ["14", "14.0", "12+", "2.5", "3e9", "-2"],
    "bottom_hole_latitude": ["51.5", "0", "north"],
    "bottom_hole_longitude": ["-114.25", "114.25"],
    "production_fluid_type": ["\tCRUDE\u00a0 OIL ", "GAS"],
    "depth": ["1000.1", "2000", "3500.55", "1800 m"],
    "water": ["0.0", "0.0", "120.5", "-3", "999"],
    "end_date": [
        format_timestamp("2020-05-03"),
        " 2020-05-03\t 23:59:59.123456 ",
        *_INVALID_DATES,
    ],
    "kind": [
        "Additive",
        "Additive",
        "Additive",
        "Carrier  Fluid",
        "CARRIER FLUID",
        "Proppant",
    ],
    "product": ["Slick 1", "slick 1", "Gel™", 'Mix "HT"', "Sand"],
    "unit": ["kg", "kg", "Litres"],
    "quantity": _VALID_NUMBERS + _INVALID_NUMBERS[:3],
    "supplier": _KNOWN_SUPPLIERS * 4 + _NEW_SUPPLIERS,
    "purpose": ["Friction Reducer", "Gel Splitter"] * 4 + ["acid", "Zinc", *"PQRSTUV"],
    "name": [
        "Velmanol",
        "VELMANOL ",
        "n,n-dikel (2-orvyl) o'lan 2b",
        "α-résine",
        "Water",
        "b",
        "a",
    ],
    "cas": [
        *["11-11-1", "132-74-5", "22-22-2", "33-33-3", "44-44-4"] * 3,
        *["5-55-5", "Trade Secret", "TRADE SECRET", "not available", " Not  Available"],
    ],
    "percent": _VALID_NUMBERS * 2 + _INVALID_NUMBERS,
    "concentration_hff": _VALID_NUMBERS + _INVALID_NUMBERS,
    "start": [
        format_timestamp(day)
        for day in ("2009-01-31", "2012-12-31", "2020-05-01", "2025-02-28")
    ],
    "filed": [
        format_timestamp("2025-06-01"),
        format_timestamp("2025-06-01"),
        format_timestamp("2025-07-01"),
        "00:00.0",
    ],
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all raw tables with shuffled rows and non-contiguous row numbers."""
    rng = random.Random(seed)
    delivery_dates = [dt.date(2026, month, 28) for month in (1, 2, 5, 9)]
    updates = [
        row | {"delivered_on": rng.choice(delivery_dates)}
        for row in _generate_disclosure_rows(rng, 400)
    ]
    # Add a new chemical whose most frequent name starts null, is later set by a tie-break, then changes.
    for day, name in zip(
        [*delivery_dates, delivery_dates[-1]], [None, "b", "a", "b", "B"]
    ):
        updates.append(
            make_disclosure_row(well="70", cas="77-77-7", name=name)
            | {"delivered_on": day}
        )
    null_rates = dict.fromkeys(CRITICAL_FIELDS, 0.15) | {"component_type": None}
    return write_tables(
        data_dir,
        disclosures=_number_and_shuffle_rows(
            rng, _generate_disclosure_rows(rng, 1500) + _generate_blend_rows()
        ),
        disclosure_updates=_number_and_shuffle_rows(rng, updates),
        export_lines=_shuffle_rows(
            rng, make_export_line_rows(_generate_downloads(rng))
        ),
        monitor_baselines=[
            {"baseline_no": 9, "row_count": 40, "null_rates": null_rates},
            {"baseline_no": 2, "row_count": None},
        ],
        **{
            name: _number_and_shuffle_rows(rng, rows)
            for name, rows in _lookups().items()
        },
        well_production=_number_and_shuffle_rows(rng, _generate_production_rows(rng)),
    )


def _generate_production_rows(rng: random.Random) -> list[dict[str, Any]]:
    """Generate monthly production around the 2020 jobs, with a few gaps and many duplicate months."""
    volumes = [None, float("nan"), 0.0, -2.5, 0.1, 0.2, 17.25, 1000.0 / 3]
    return [
        {
            "well_licence_number": rng.choice(
                [f"{well}"] * 20 + [f" {well:07d}"] * 20 + [None]
            ),
            "month": dt.date(2020 + month // 12, month % 12 + 1, rng.choice([1, 28])),
            "oil_m3": rng.choice(volumes),
            "gas_e3m3": rng.choice(volumes) if well % 3 else None,
        }
        for well in range(55)
        for month in range(2, 20)
        for _ in range(rng.choice([1, 1, 2]))
    ]


def _generate_disclosure_rows(rng: random.Random, count: int) -> list[dict[str, Any]]:
    rows = []
    for _ in range(count):
        well_number = 7 if rng.random() < 1 / 3 else rng.randrange(60)
        licence = rng.choice(
            [f"{well_number}", f" {well_number:07d}\u00a0", f"00{well_number}"]
        )
        if rng.random() < 0.03:
            licence = rng.choice([None, "", "(3 rows affected)", "1 2", "12.0", "٣"])
        values = {
            column: rng.choice(_MISSING_VALUES if rng.random() < 0.08 else choices)
            for column, choices in _COLUMN_CHOICES.items()
        }
        rows += [make_disclosure_row(well=licence, **values)] * rng.choice(
            [1] * 15 + [2, 3]
        )
    return rows


def _generate_blend_rows() -> list[dict[str, Any]]:
    """Generate identical, similar and near-miss product blends, with CAS numbers linked by shared names."""
    blends = {
        "A": range(5),
        "B": range(5),
        "C": range(4),
        "D": range(1, 6),
        "E": range(6),
    }
    return [
        make_disclosure_row(
            well="90",
            product=product,
            cas=f"9{n}-00-0",
            name=f"link {n + (product == 'E')}",
        )
        for product, ingredient_ids in blends.items()
        for n in ingredient_ids
    ]


def _generate_downloads(rng: random.Random) -> dict[int, list[str]]:
    dirty_rows = _generate_disclosure_rows(rng, 100)
    rows = [
        row | {"component_supplier_name": rng.choice(_KNOWN_SUPPLIERS)}
        for row in dirty_rows
    ]
    base_rows, headers = rows[:50], list(TITLES)
    return {
        1: ["<html>", "Service unavailable", "</html>"],
        2: make_export_lines(base_rows),
        3: make_export_lines(base_rows),
        5: make_export_lines(base_rows[::-1], headers[::-1]),
        6: make_export_lines(base_rows, delimiter=","),
        7: make_export_lines(
            base_rows + base_rows[:3], preamble=["moved", "down", *PREAMBLE]
        ),
        8: make_export_lines(
            base_rows[5:],
            [f" {header} " for header in headers] + ["", "Source", "Licensee"],
        ),
        9: make_export_lines(base_rows, headers[:2] + headers[3:18]),
        10: make_export_lines(dirty_rows),
        11: make_export_lines(
            base_rows[:10], ["\ufeff" + headers[0], *headers[1:]], preamble=[]
        ),
        12: make_export_lines([row | {"licensee": " "} for row in base_rows])
        + ["42|short"],
        13: make_export_lines([]),
        14: make_export_lines(rows[3:56]),
        20: make_export_lines(base_rows)[:30],
    }


def _lookups() -> dict[str, list[dict[str, Any]]]:
    well_list_lines = [
        "U1\t1\t\tname\t0\t5",
        'U1\t1\t\t"name\t 0012\t5.0\tK\tSEALED',
        "U1\t1\t\tname\t13\t5",
        "U2\t2\t\tname\t12\t6\tK\tSEALED\tsurplus",
        "U2\t2\t\tname\t13\t6",
        "U3\t3\t\tname\t12",
        "U3\t3\t\tname\t12\t5",
        "U4\t4\t\tname\t14\t0",
        "U5\t5\t\tname\t12\t99",
        "NULL\t\t\t\t12\t5",
        "",
    ]
    pools = [
        ("012", 'North, "upper"', "5", "KELVORN A", "KELVORN"),
        ("12", "North", "5.0", "X", "OTHER"),
        ("13", " South\n", "6", "N/A", "MARROWICK"),
        ("14", "East", "0", " ", None),
        (None, "Nowhere", "5", "X", "X"),
        ("12", "North", "text", "X", "X"),
    ]
    licensees = [
        "Orvanth Energy Ltd.(K1)",
        " Quillmarr Resources Inc. (Z1)",
        "A (B) C (D)",
        "(K9)",
        None,
    ]
    licences = [(f"W {n:07d}", licensees[n % 7 % 5]) for n in range(50)]
    licences += [
        ("W 7", "Later Holder"),
        ("W0000051", "Joined"),
        (" N/A ", "Nobody"),
        (None, "Nobody"),
    ]
    supplier_mappings = [
        ("Vanthorp Well Services", "VANTHORP WELL SERVICES"),
        ("vanthorp", "Wrong"),
        (" VANTHORP ", "vanthorp well services"),
        ("Iskarra Pumping Ltd.", "Iskarra Pumping Ltd."),
        ("Old Co", "Chain 0"),
        *((f"Chain {n}", f"Chain {n + 1}") for n in range(9)),
        *(
            (f"Loop {source}", f"Loop {target}")
            for source, target in ("AD", "DC", "CB", "BD")
        ),
        ("Gone", "Somebody"),
        ("Gone", "NULL"),
        (None, "S1"),
        ("Procédés Inc.", "Procédés Inc."),
    ]
    pool_columns = (
        "field_code",
        "field_name",
        "pool_code",
        "production_pool_name",
        "geological_pool_name",
    )
    return {
        "well_list": [{"line": line} for line in well_list_lines],
        "field_pools": [dict(zip(pool_columns, row)) for row in pools],
        "licence_list": [
            dict(zip(("licence_number", "company_name"), row)) for row in licences
        ],
        "supplier_map": [
            dict(zip(("variant", "canonical"), row)) for row in supplier_mappings
        ],
    }


def _number_and_shuffle_rows(
    rng: random.Random, rows: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    return _shuffle_rows(
        rng, [row | {"row_no": 97 * index} for index, row in enumerate(rows)]
    )


def _shuffle_rows(
    rng: random.Random, rows: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    return rng.sample(rows, len(rows))
