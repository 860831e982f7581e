import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from regsift.operators.dedup import compare_survivorship_rules, deduplicate
from regsift.operators.duplicates import (
    build_audit_trail,
    dispositions,
    build_golden_records,
    find_recoverable_companies,
)
from regsift.operators.validation import validate
from regsift.rules import DedupRules
from regsift.workspace import materialize
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    BLANK_RECORD,
    to_multiset,
    make_cleansed_df,
    collect_column,
    make_raw_df,
    record,
    collect_task_metrics,
    make_distinct_records,
)

# Duplicates of one company in rank order. Each ID after the first names the criterion that ranks it below the first.
DUPLICATE_CANDIDATES = [
    record(entity_id="best"),
    record(entity_id="entity_id"),
    record(entity_id="a name_length", entity_name="Harbour Mills"),
    record(
        entity_id="a last_update",
        entity_name="Harbour Mills Limited",
        last_update="12/31/21",
    ),
    record(entity_id="a completeness", last_update="1/1/24", industry=None),
]


def surviving_ids(df, **rules):
    return sorted(
        collect_column(deduplicate(df, DedupRules(**rules)), "entity_id"), key=str
    )


def test_survivorship_criteria_apply_in_priority_order(spark):
    rows = [
        row | {"registration_number": f"N{start}"}
        for start in range(len(DUPLICATE_CANDIDATES))
        for row in DUPLICATE_CANDIDATES[start:][::-1]
    ]
    survivors_df = deduplicate(make_cleansed_df(spark, *rows)).orderBy(
        "registration_number"
    )
    assert collect_column(survivors_df, "entity_id") == [
        row["entity_id"] for row in DUPLICATE_CANDIDATES
    ]


def test_audit_trail_reports_deciding_criterion_for_each_duplicate(spark):
    audit_df = build_audit_trail(
        make_cleansed_df(
            spark,
            *DUPLICATE_CANDIDATES,
            DUPLICATE_CANDIDATES[0],
            DUPLICATE_CANDIDATES[0] | {"state": None},
        )
    )
    expected = [
        (row["entity_id"], row["entity_id"].split()[-1])
        for row in DUPLICATE_CANDIDATES[1:]
    ]
    expected += [("best", "identical"), ("best", "other_columns")]
    assert sorted(audit_df.select("entity_id", "lost_on").collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("composite", "147"),
        ("exact_match", "134567"),
        ("number_and_name", "13467"),
        ("fuzzy_match", "1346"),
    ],
)
def test_each_strategy_keeps_expected_records(spark, strategy, expected):
    df = make_cleansed_df(
        spark,
        record(entity_id="1"),
        record(entity_id="2"),
        record(entity_id="3", entity_name="Quarry Co"),
        record(entity_id="4", registration_number=None),
        record(entity_id="5", registration_number=None),
        record(entity_id="6", entity_name=None),
        record(entity_id="7", registration_number="AB1234567899"),
    )
    assert surviving_ids(df, strategy=strategy) == list(expected)


@pytest.mark.parametrize(
    ("keep", "kept"),
    [("most_complete", None), ("first", "10"), ("last", "91"), ("latest", "9")],
)
def test_survivorship_rule_selects_expected_record(spark, keep, kept):
    other_rows = [
        record(entity_id="10"),
        record(entity_id="9", last_update="1/1/24"),
        record(entity_id="91"),
    ]
    df = make_cleansed_df(
        spark, record(entity_id=None), *[row | {"industry": None} for row in other_rows]
    )
    assert surviving_ids(df, keep=keep) == [kept]


# Synthetic records with null IDs, duplicate IDs and IDs that prefix other IDs, plus identical records with no key.
EDGE_CASE_ID_RECORDS = [
    *[record(entity_id=source_id) for source_id in (None, "9", "91", "91", "10")],
    record(entity_id="91", industry=None),
    *[
        record(entity_id=None, registration_number=None, state=state)
        for state in (None, "Quebec", "Ontario")
    ],
    *[BLANK_RECORD] * 3,
]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ID_RECORDS, make_edge_case_tables()["legacy_entities"] * 2, []],
    ids=["ids", "twice", "empty"],
)
def test_survivorship_comparison_matches_individual_runs(spark, rows):
    df = make_cleansed_df(spark, *rows).coalesce(2)
    keep_rules = ["first", "last", "latest"]
    actual = to_multiset(compare_survivorship_rules(df, keep_rules))
    rows_by_rule = {
        keep: to_multiset(deduplicate(df, DedupRules(keep=keep)).drop("group_rows"))
        for keep in keep_rules
    }
    assert actual == {
        (keep, *row): count
        for keep in keep_rules
        for row, count in rows_by_rule[keep].items()
    }


def test_survivorship_comparison_shuffles_one_row_per_company_per_task(spark, tmp_path):
    skewed_key = F.expr("if(int(entity_id) < 200, 'N/A', registration_number)")
    df = make_distinct_records(spark, 1000).withColumn(
        "registration_number", skewed_key
    )
    single_file_df = materialize(df.coalesce(1), "records")
    tasks = collect_task_metrics(
        spark,
        lambda: compare_survivorship_rules(single_file_df, ["first", "last"]),
        tmp_path,
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        == 801
    )


def test_different_key_types_do_not_collide(spark):
    keys = [("A1", "B"), ("A", "1B"), ("A1B", None), (None, "A1B")]
    df = make_cleansed_df(
        spark,
        *[
            record(registration_number=number, entity_name=name)
            for number, name in keys
        ],
    )
    assert (
        len(surviving_ids(df))
        == len(surviving_ids(df, strategy="number_and_name"))
        == 4
    )


def test_null_key_records_are_kept_and_summed_separately(spark):
    df = (
        make_cleansed_df(spark, *[BLANK_RECORD] * 3, record(), record())
        .coalesce(1)
        .withColumn("n", F.lit(5))
    )
    survivors_df = deduplicate(df, summed=["n"]).select("group_rows", "n")
    assert to_multiset(survivors_df) == {(1, 5): 3, (2, 10): 1}


def test_surviving_ids_strategy_drops_null_ids_and_keeps_shared_ids(spark):
    df = make_cleansed_df(
        spark,
        record(entity_id="1"),
        record(entity_id="2", entity_name="Loser"),
        record(entity_id="2", registration_number="X1"),
        record(entity_id=None, registration_number="X2"),
    )
    assert surviving_ids(df, strategy="surviving_ids") == ["1", "2", "2"]


def test_surviving_ids_strategy_includes_dropped_records_in_totals(spark):
    rows = [
        record(),
        record(),
        record(entity_id="2", entity_name="Loser"),
        BLANK_RECORD,
        BLANK_RECORD,
    ]
    df = make_cleansed_df(spark, *rows).coalesce(1).withColumn("n", F.lit(5))
    totals = Observation()
    survivors_df = deduplicate(df, DedupRules("surviving_ids"), ["n"], totals)
    assert (collect_column(survivors_df, "n"), totals.get) == ([10], {"n": 25})
    with pytest.raises(ValueError, match="reports no totals"):
        deduplicate(df, summed=["n"], totals=Observation())


def test_raw_dates_compare_lexicographically(spark):
    dates_by_id = {"1": "12/1/24", "2": "9/1/2", "3": "9/1/20"}
    df = make_raw_df(
        spark,
        *[record(entity_id=key, last_update=text) for key, text in dates_by_id.items()],
    )
    assert surviving_ids(df) == ["3"]


def test_dedup_is_idempotent_and_independent_of_order_and_partitioning(spark):
    rows = make_edge_case_tables()["legacy_entities"]
    deduped_df = deduplicate(make_cleansed_df(spark, *rows).coalesce(1)).drop(
        "group_rows"
    )
    shuffled_df = make_cleansed_df(
        spark, *random.Random(1).sample(rows, len(rows))
    ).repartition(7)
    assert (
        to_multiset(deduplicate(shuffled_df).drop("group_rows"))
        == to_multiset(deduped_df)
        == to_multiset(deduplicate(deduped_df).drop("group_rows"))
    )


def test_golden_record_fills_nulls_from_highest_ranked_non_null_value(spark):
    golden_record = build_golden_records(
        make_cleansed_df(
            spark,
            record(entity_id="1", industry=None),
            record(
                entity_id="2",
                industry="Mining",
                status=None,
                contact_email=None,
                entity_type="Trust",
            ),
            BLANK_RECORD
            | {"registration_number": "AB1234567890", "industry": "Energy"},
        )
    ).first()
    assert (
        golden_record.entity_id,
        golden_record.entity_type,
        golden_record.industry,
    ) == ("1", "Company", "Mining")
    assert (golden_record.group_rows, golden_record.gaps_filled) == (3, 1)


def test_company_with_rejected_survivor_is_not_loaded_but_is_recoverable(spark):
    df = validate(
        make_cleansed_df(
            spark, record(status="Closed"), record(entity_id="2", industry=None)
        )
    )
    dispositions_df = dispositions(df).select(
        "entity_id", "disposition", "is_valid", "company_loaded"
    )
    assert sorted(dispositions_df.collect()) == [
        ("1", "rejected", False, False),
        ("2", "duplicate", True, False),
    ]
    recoverable_df = find_recoverable_companies(df).select(
        "entity_id", "rejected_id", "rejection_reasons"
    )
    assert recoverable_df.collect() == [("2", "1", "Invalid status value")]
