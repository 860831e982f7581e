"""Compare blocking-key searches with brute-force all-pairs matching, using synthetic strings with deliberate typos."""

import random
from fractions import Fraction
from itertools import combinations
from string import ascii_uppercase

import pytest

from regsift.matching import band_keys, chunk_keys, deletion_keys, fuzzy
from regsift.matching.components import describe_components
from regsift.matching.edit_join import find_close_pairs, numbered
from regsift.matching.linking import link_by_shared_keys
from regsift.queries.inputs import cleaned
from regsift.rules import MatchRules
from regsift.workspace import materialize
from tests.support import (
    to_multiset,
    make_df,
    levenshtein,
    add_typos,
    reference_connected_components,
)

MATCH_INPUT_SCHEMA = "registration_number string, entity_name string"


def similarity(left, right):
    return 1 - Fraction(levenshtein(left, right), max(len(left), len(right)))


def random_spelling_variants(rng, length, num_variants, alphabet):
    original = "".join(rng.choices(alphabet, k=length))
    return [
        add_typos(rng, original, rng.randrange(2 + length // 5), alphabet)
        for _ in range(num_variants)
    ]


@pytest.mark.parametrize("sides", [(0,), (-1, 1)], ids=["one table", "two tables"])
@pytest.mark.parametrize("frequent_from", [3, 10_000], ids=["in tiles", "joined"])
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, sides, frequent_from
):
    monkeypatch.setattr(chunk_keys, "FREQUENT_KEY_ROWS", frequent_from)
    monkeypatch.setattr(chunk_keys, "ROWS_PER_TILE_SIDE", 150)
    rng = random.Random(5)
    rows, expected = [], {}
    for scope, tolerance_pct in enumerate([0, 7, 15, 25, 37, 60, 100]):
        variant_groups = [
            random_spelling_variants(rng, length, 7, "ABC É\U00020bb7")
            for length in (1, 4, 8, 12, 16, 17, 20, 27, 64, 80)
        ]
        texts = sorted(
            {
                (rng.choice(sides), text)
                for variants in variant_groups
                for text in variants
            }
        )
        rows += [(scope, side, text, tolerance_pct / 100) for side, text in texts]
        for (left_side, left), (right_side, right) in combinations(texts, 2):
            if left_side + right_side == 0 and similarity(left, right) >= 1 - Fraction(
                tolerance_pct, 100
            ):
                expected[scope, left, right, levenshtein(left, right)] = 1

    pairs_df = find_close_pairs(
        make_df(spark, rows, "scope int, side int, text string, tolerance double")
    )
    assert (
        to_multiset(
            pairs_df.selectExpr(
                "left.scope", "left.text AS a", "right.text AS b", "distance"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name_weight", "threshold", "few_names"),
    [("0.4", "0.85", 32), ("0.4", "0.85", 1), ("0.8", "0.7", 2)],
    ids=["defaults", "crowded numbers", "any number can match"],
)
def test_fuzzy_pairs_match_brute_force(
    spark, monkeypatch, name_weight, threshold, few_names
):
    monkeypatch.setattr(fuzzy, "FEW_NAMES", few_names)
    monkeypatch.setattr(fuzzy, "FEW_NUMBERS", few_names)
    rng, rows = random.Random(9), set()
    for number_length, name_length in [
        (4, 8),
        (8, 16),
        (12, 8),
        (12, 24),
        (13, 40),
        (20, 16),
    ]:
        numbers, names = random_spelling_variants(
            rng, number_length, 7, "1234"
        ), random_spelling_variants(rng, name_length, 5, ascii_uppercase)
        rows |= {(rng.choice(numbers), rng.choice(names)) for _ in range(25)}
    weight = Fraction(name_weight)
    expected = {
        (*left, *right): 1
        for left, right in combinations(sorted(rows), 2)
        if weight * similarity(left[1], right[1])
        + (1 - weight) * similarity(left[0], right[0])
        >= Fraction(threshold)
    }

    rules = MatchRules(float(weight), float(1 - weight), float(threshold))
    pairs_df = fuzzy.match_pairs(make_df(spark, rows, MATCH_INPUT_SCHEMA), rules)
    assert len(expected) > 50
    assert to_multiset(pairs_df.select("left.*", "right.*").toDF(*"abcd")) == expected


def test_threshold_is_inclusive_and_placeholders_never_match(spark):
    rows = [
        ("1111", "same"),
        ("1112", "SAME"),
        ("77", "ABCDEFGH"),
        ("77", "ABCDEXYZ"),
        ("000", "Z"),
        ("0000", "Z"),
    ]
    rows += [("AB1234567890", "ABCDEFGHIJKLMNOP"), ("AB1734567290", "ABCDEFGHIJKLMNYZ")]
    pairs_df = fuzzy.match_pairs(make_df(spark, rows, MATCH_INPUT_SCHEMA))
    assert to_multiset(pairs_df.select("left.number", "score")) == {
        (number, 0.85): 1 for number in ("1111", "77", "AB1234567890")
    }


def test_finds_best_register_match_and_breaks_ties_by_smallest_id(spark):
    register = [
        (5, "AB1234567891", "Mill"),
        (4, "AB1234567892", "Mill"),
        (3, "AB1234567800", "Mill"),
    ]
    incoming = [
        (1, "AB1234567899", "Mill"),
        (2, " ab1234567891", "MILL"),
        (3, "XY99", "Mill"),
        (4, None, "Mill"),
    ]
    incoming, register = (
        make_df(spark, rows, f"entity_id bigint, {MATCH_INPUT_SCHEMA}")
        for rows in (incoming, register)
    )
    matches_df = fuzzy.find_best_matches(incoming, register).select(
        "entity_id", "loaded_id", "score"
    )
    assert set(to_multiset(matches_df)) == {
        (1, 4, 0.95),
        (2, 5, 1.0),
        (3, None, None),
        (4, None, None),
    }


def random_company_name(rng):
    words = [
        "".join(rng.choices(ascii_uppercase, k=rng.randint(3, 9)))
        for _ in range(rng.randint(1, 2))
    ]
    return " ".join(
        [
            *words,
            rng.choice(["MILLS", "HOLDINGS", "TRADING"]),
            rng.choice(["LTD", "LIMITED", "TRUST"]),
        ]
    )


def test_approximate_name_search_reaches_90_percent_recall_without_false_positives(
    spark,
):
    rng = random.Random(11)
    originals = [random_company_name(rng) for _ in range(70)]
    names = sorted(
        {
            add_typos(rng, name, edits, ascii_uppercase)
            for name in originals
            for edits in (0, 1, 2)
        }
    )
    expected = {
        pair for pair in combinations(names, 2) if similarity(*pair) >= Fraction("0.85")
    }
    pairs_df = fuzzy.find_similar_names(
        make_df(spark, [(name,) for name in names], "entity_name string")
    )
    actual = to_multiset(pairs_df.select("left_name", "right_name"))
    assert (
        set(actual) <= expected
        and len(actual) == actual.total() >= 0.9 * len(expected) > 100
    )


def test_matches_misspelled_names_under_skewed_registration_number(spark):
    rng = random.Random(12)
    register = [(key, "9999999999", random_company_name(rng)) for key in range(200)]
    sample = register[:120]
    incoming = [
        (key, number, add_typos(rng, name, 1 + key % 6, ascii_uppercase))
        for key, number, name in sample
    ]
    best_matches = {
        key: max((similarity(name, row[2]), -row[0]) for row in register)
        for key, _, name in incoming
    }
    expected = {
        (key, -negated_id)
        for key, (score, negated_id) in best_matches.items()
        if score >= Fraction(5, 8)
    }
    input_dfs = (
        make_df(spark, rows, f"entity_id bigint, {MATCH_INPUT_SCHEMA}")
        for rows in (incoming, register)
    )
    actual = set(
        to_multiset(
            fuzzy.find_best_matches(*input_dfs).select("entity_id", "loaded_id")
        )
    )
    assert len(actual & expected) >= 0.98 * len(expected) > 100


def test_band_key_collisions_grow_less_than_20x_for_10x_data(spark, data_dir):
    def count_collisions(scale):
        df = cleaned(spark, str(data_dir / scale)).filter(
            "registration_number IS NULL AND entity_name IS NOT NULL"
        )
        names_df = df.selectExpr(
            "upper(entity_name) AS text",
            "0 AS scope",
            "0 AS side",
            "0.15D AS tolerance",
        )
        return band_keys.find_collisions(numbered(names_df.distinct())).count()

    assert count_collisions("sf0.1") < 20 * count_collisions("sf0.01")


def test_sequential_numbers_have_bounded_collisions(spark):
    numbers_df = spark.range(3000).selectExpr(
        "concat('AB', 1234560000 + id) AS text",
        "repeat('N', 15 + pmod(hash(id), 40)) AS companion",
        *[
            "0 AS scope",
            "0 AS side",
            "0.2499D AS tolerance",
            "0.375D AS companion_tolerance",
        ],
    )
    assert (
        deletion_keys.collisions(materialize(numbered(numbers_df), "texts")).count()
        < 400 * 3000
    )


def test_skewed_suffixes_are_split_across_buckets_without_losing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(deletion_keys, "KEYS_PER_BUCKET", 1500)
    rng = random.Random(4)
    texts = sorted(
        {
            f"{text}B01"
            for _ in range(12)
            for text in random_spelling_variants(rng, 10, 12, "0123456789")
        }
    )
    expected = {
        pair: 1
        for pair in combinations(texts, 2)
        if similarity(*pair) >= Fraction(3, 4)
    }
    df = make_df(
        spark,
        [(0, 0, text, 0.25) for text in texts],
        "scope int, side int, text string, tolerance double",
    )
    assert (
        to_multiset(
            find_close_pairs(df).selectExpr("left.text AS a", "right.text AS b")
        )
        == expected
    )

    bucketed_df, _ = deletion_keys.assign_buckets(
        materialize(numbered(df).filter("length < long_from"), "texts")
    )
    assert max(to_multiset(bucketed_df.select("bucket")).values()) < len(texts)


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(200, 260)
    ]
    edges += [tuple(rng.choices(range(300, 400), k=2)) for _ in range(70)]
    nodes_df = make_df(
        spark, [(node, 2) for node in range(400)], "node int, weight bigint"
    )
    components_df = describe_components(nodes_df, make_df(spark, edges, "a int, b int"))

    roots = reference_connected_components(range(400), edges)
    sizes = {node: list(roots.values()).count(root) for node, root in roots.items()}
    assert to_multiset(components_df) == {
        (node, root, sizes[node], 2 * sizes[node]): 1 for node, root in roots.items()
    }


def test_links_records_transitively_but_not_through_placeholders(spark):
    rows = [
        (None, "b"),
        ("x1", "B"),
        ("X1", "a"),
        ("X1", None),
        ("N/A", "c"),
        ("N/A", "d"),
        ("N/A", None),
    ]
    linked_df = link_by_shared_keys(
        make_df(spark, [*rows, ("Y2", None)], MATCH_INPUT_SCHEMA)
    ).select("cluster_tag", "cluster_rows")
    assert to_multiset(linked_df) == {
        ("N:A", 4): 4,
        ("N:C", 1): 1,
        ("N:D", 1): 1,
        ("R:Y2", 1): 1,
    }
