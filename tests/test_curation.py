"""Tests that candidate filtering in similarity joins keeps every match found by brute force."""

from __future__ import annotations

import itertools
import random

from fluidledger.curation.ingredients import find_invalid_cas_numbers
from fluidledger.curation.products import find_similar_pairs
from fluidledger.curation.suppliers import find_closest_variants
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.schema import CAS, PRODUCT, PURPOSE, SUPPLIER, WELL, build_schema_ddl
from tests.support.build import make_disclosure_row, make_df, make_raw_table
from tests.support.compare import collect_sorted_rows


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target, 1):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def test_closest_variants_match_brute_force(spark):
    rng, alphabet = random.Random(8), "ABCDEFGHÉ𝔸"
    variants = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 26)] * 2
    }

    def add_typos(text):
        for _ in range(rng.randrange(len(text) // 4 + 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "X", "X"]) + text[pos + rng.randrange(2) :]
            )
        return text or "X"

    names = sorted({add_typos(variant) for variant in sorted(variants) * 6})
    expected = []
    for name in names:
        distances = [(edit_distance(name, variant), variant) for variant in variants]
        matches = [
            (edits, text)
            for edits, text in distances
            if 5 * edits <= max(len(name), len(text))
        ]
        expected.append((name, *min(matches, default=(None, None))))

    unmatched_rows = [(name, "UNMATCHED", 1) for name in names]
    result_df = find_closest_variants(
        make_df(
            spark,
            "component_supplier_name string, supplier_flag string, row_count int",
            unmatched_rows,
        ),
        make_df(spark, "variant string, canonical string", zip(variants, variants)),
    )
    assert (
        collect_sorted_rows(result_df, "supplier_name", "distance", "variant")
        == expected
    )
    assert {None, 0, 1, 4} <= {distance for _, distance, _ in expected}


def test_similar_products_match_brute_force(spark):
    rng = random.Random(9)
    base_blends = [
        set(rng.sample(range(60), size)) | {0} for size in (3, 4, 5, 8, 10, 15, 25)
    ]
    blends = {
        f"P{n:03d}": rng.choice(base_blends)
        ^ set(rng.sample(range(60), rng.randrange(4)))
        for n in range(150)
    }
    expected = [
        (left, right, len(blends[left] & blends[right]))
        for left, right in itertools.combinations(
            [name for name in blends if len(blends[name]) >= 4], 2
        )
        if 5 * len(blends[left] & blends[right])
        >= 4 * len(blends[left] | blends[right])
    ]
    ingredient_rows = [
        ("1", "S", name, "Gel", str(cas))
        for name, blend in blends.items()
        for cas in blend
    ]
    df = make_df(
        spark,
        build_schema_ddl([WELL, SUPPLIER, PRODUCT, PURPOSE, CAS]),
        ingredient_rows,
    )
    assert (
        collect_sorted_rows(find_similar_pairs(df), "product_a", "product_b", "shared")
        == expected
    )
    assert len(expected) > 200


def test_repairs_only_recognizable_cas_numbers(spark):
    cas_values = [
        "7732-18-5",
        "7732 18 5",
        "007732-18-5",
        "7732185",
        "7732-18-4",
        "2019-04-14",
        "10231",
    ]
    cleaned_df = clean_rows(
        make_raw_table(
            spark, "disclosures", [make_disclosure_row(cas=cas) for cas in cas_values]
        )
    )
    assert collect_sorted_rows(
        find_invalid_cas_numbers(cleaned_df), "cas_hmirc", "problem", "repaired"
    ) == [
        ("007732-18-5", "MISFORMATTED", "7732-18-5"),
        ("10231", "NOT_A_CAS", None),
        ("2019-04-14", "NOT_A_CAS", None),
        ("7732 18 5", "MISFORMATTED", "7732-18-5"),
        ("7732-18-4", "BAD_CHECK_DIGIT", None),
        ("7732185", "MISFORMATTED", "7732-18-5"),
    ]
