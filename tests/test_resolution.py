import json
from collections import defaultdict

from pyspark.sql import functions as F

from regsift.matching.learning import MatchModel
from regsift.matching.resolution import (
    NEIGHBOURS,
    generate_candidate_pairs,
    resolve_companies,
)
from regsift.matching.verdicts import merge_by_verdicts
from regsift.queries.dedup import dedup_entities
from regsift.queries.inputs import cleaned
from regsift.queries.learning import resolve_entities_learned
from regsift.schema import SOURCE_COLUMNS
from regsift.sources.tables import TABLE_SCHEMAS
from tests.support import (
    BLANK_RECORD,
    to_multiset,
    make_cleansed_df,
    collect_column,
    make_df,
    record,
    reference_connected_components,
    write_tables,
)

INCORPORATION_DATE_MODEL = MatchModel(
    prior=0.1, weights={"incorporation_date": {"equal": 5.0}}
)


def companies(resolved_df):
    ids_by_company = defaultdict(list)
    for row in resolved_df.collect():
        ids_by_company[row.company_id].append(row.entity_id)
    return sorted(map(sorted, ids_by_company.values()))


def test_resolved_companies_agree_with_held_out_labels(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.01")
    resolved_df = resolve_entities_learned(spark, input_dir, str(tmp_path))
    assert json.loads((tmp_path / "quality.json").read_text())["f1"] >= 0.9
    assert to_multiset(resolved_df.select(*SOURCE_COLUMNS)) == to_multiset(
        cleaned(spark, input_dir)
    )
    survivor_counts = collect_column(
        resolved_df.groupBy("company_id").agg(F.count_if("is_survivor").alias("n")), "n"
    )
    assert set(survivor_counts) == {1}
    assert len(survivor_counts) >= 0.85 * dedup_entities(spark, input_dir).count()


def test_links_records_with_missing_or_mistyped_numbers_but_not_blank_records(spark):
    df = make_cleansed_df(
        spark,
        *[record(entity_id="1")] * 2,
        record(
            entity_id="2",
            registration_number=None,
            entity_name="Harbour Mils",
            contact_email=None,
        ),
        record(entity_id="3", registration_number="AB1234567980"),
        record(
            entity_id="4", registration_number="XY1", incorporation_date="1999-01-01"
        ),
        *[BLANK_RECORD | {"entity_id": "5"}] * 2,
        *[
            BLANK_RECORD | {"entity_id": source_id, "registration_number": "N/A"}
            for source_id in "67"
        ],
    )
    resolved_df = resolve_companies(df, INCORPORATION_DATE_MODEL)
    assert companies(resolved_df) == [
        ["1", "1", "2", "3"],
        ["4"],
        ["5"],
        ["5"],
        ["6", "7"],
    ]
    assert sorted(collect_column(resolved_df.filter("is_survivor"), "entity_id")) == [
        "1",
        "4",
        "5",
        "5",
        "6",
    ]


def test_large_block_stays_connected_with_bounded_candidate_pairs(
    spark, as_on_a_cluster
):
    block_size = 300
    profiles_df = make_cleansed_df(spark, record()).withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(block_size)))
    )
    pairs = generate_candidate_pairs(profiles_df).collect()
    assert len(pairs) <= NEIGHBOURS * block_size
    assert set(
        reference_connected_components(range(1, block_size + 1), pairs).values()
    ) == {1}


def test_candidate_pairs_span_block_partitions_and_are_deduplicated(spark, monkeypatch):
    monkeypatch.setattr("regsift.matching.resolution.STRETCH_ROWS", 7)
    profiles_df = make_cleansed_df(spark, record(), record()).withColumn(
        "node", F.explode(F.lit(list(range(40))))
    )
    expected = {
        (a, b): 1 for a in range(40) for b in range(a + 1, min(a + NEIGHBOURS + 1, 40))
    }
    assert to_multiset(generate_candidate_pairs(profiles_df)) == expected


def test_saturated_prefilter_does_not_affect_resolution(spark, data_dir, monkeypatch):
    df = cleaned(spark, str(data_dir / "sf0.001")).fillna("", ["entity_id"])
    expected = companies(resolve_companies(df, INCORPORATION_DATE_MODEL))
    monkeypatch.setattr("regsift.operators.sieve.SIEVE_WORDS", 1)
    assert companies(resolve_companies(df, INCORPORATION_DATE_MODEL)) == expected


def test_held_out_labels_do_not_affect_resolution(spark, tmp_path):
    rows = [
        record(entity_id="1"),
        record(entity_id="2", industry=None),
        record(entity_id="3"),
    ]
    input_dir = write_tables(
        tmp_path,
        legacy_entities=rows,
        reviewed_pairs=[(5, "1", "2", True), (6, "1", "2", None)],
    )
    assert companies(resolve_entities_learned(spark, input_dir)) == [["1", "3"], ["2"]]


def test_empty_tables_have_no_companies(spark, tmp_path):
    assert resolve_entities_learned(spark, write_tables(tmp_path)).isEmpty()


def test_reviewed_matches_merge_transitively_unless_labels_conflict(spark):
    numbers = {
        "1": "A1",
        "2": "A2",
        "3": "A3",
        "4": "B1",
        "5": "B2",
        "6": "B3",
        "7": "N/A",
        "8": "A1",
    }
    rows = [
        record(entity_id=key, registration_number=number, industry=None)
        for key, number in numbers.items()
    ]
    rows[2]["industry"] = "Farming"
    chain = [("1", "2", True), ("2", "1", True), ("3", "2", True)]
    conflicting = [("4", "5", True), ("5", "6", True), ("6", "4", False)]
    ignored = [
        ("1", "8", False),
        ("1", "7", True),
        ("3", "4", None),
        ("3", "5", False),
        ("1", "9", True),
    ]
    reviewed_pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(chain + conflicting + ignored)
    ]
    pairs_df = make_df(spark, reviewed_pairs, TABLE_SCHEMAS["reviewed_pairs"])
    result = merge_by_verdicts(
        make_cleansed_df(spark, *rows, BLANK_RECORD | {"entity_id": "9"}), pairs_df
    )
    assert sorted(result.companies.drop("key_kind", "kept_kind").collect()) == [
        *[(number, "merged", 3, "A3") for number in ("A1", "A2", "A3")],
        *[(number, "disputed", 3, number) for number in ("B1", "B2", "B3")],
        ("N/A", "alone", 1, "N/A"),
    ]
    assert sorted(collect_column(result.survivors, "entity_id")) == [
        "3",
        "4",
        "5",
        "6",
        "7",
    ]
    assert (
        sorted(
            result.disputes.select(
                "left_entity_id", "right_entity_id", "is_match"
            ).collect()
        )
        == conflicting
    )
