from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from regsift.operators import rule_sets
from regsift.operators.quarantine import apply_fixes, stratified_sample
from regsift.operators.validation import accepted, rejected, rejection_reasons, validate
from regsift.queries.inputs import build_stages
from regsift.queries.validation import sample_quarantine_for_review
from regsift.rules import ValidationRules
from regsift.schema import LABEL_COLUMNS
from regsift.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    BLANK_RECORD,
    to_multiset,
    make_cleansed_df,
    collect_column,
    make_df,
    make_raw_df,
    record,
    write_tables,
)


def reasons(df, rules=ValidationRules()):
    return collect_column(validate(df, rules), rejection_reasons(rules))


def test_each_rejection_reason_is_reported_once(spark):
    cases = [
        (record(status=None, entity_name="\U00020bb7" * 150), None),
        (record(entity_type=None), "Missing required fields"),
        (BLANK_RECORD, "Missing required fields"),
        (record(entity_type="company"), "Invalid entity type"),
        (record(entity_name="x" * 151), "Field length exceeded"),
        (record(status="s" * 31), "Invalid status value; Field length exceeded"),
        (
            record(entity_name=" ", industry="i" * 101),
            "Missing required fields; Field length exceeded",
        ),
    ]
    assert reasons(make_cleansed_df(spark, *[row for row, _ in cases])) == [
        reason for _, reason in cases
    ]


def test_missing_values_yield_null_flags_but_non_null_is_valid(spark):
    flags = validate(make_cleansed_df(spark, BLANK_RECORD)).first()
    assert (flags.valid_entity_type, flags.valid_field_lengths, flags.is_valid) == (
        None,
        None,
        False,
    )


def test_raw_blank_and_padded_values_fail_validation(spark):
    raw_df = make_raw_df(
        spark, record(entity_name="  "), record(status=""), record(entity_type="Trust ")
    )
    assert reasons(raw_df) == [
        "Missing required fields",
        "Invalid status value",
        "Invalid entity type",
    ]


def test_optional_rules_apply_only_when_enabled(spark):
    df = make_cleansed_df(
        spark, record(last_update="1/1/09", country=None, country_code=None), record()
    )
    rules = ValidationRules(check_date_logic=True, check_country_state=True)
    assert reasons(df) == [None, None]
    assert reasons(df, rules) == ["Date logic error; Country-State inconsistency", None]


def test_custom_rules_replace_defaults(spark):
    rules = ValidationRules(["last_update"], {"country_code": ["DE"]}, {"industry": 3})
    assert reasons(
        make_cleansed_df(spark, record(entity_type=None, last_update=None)), rules
    ) == ["Missing required fields; Invalid country code value; Field length exceeded"]


def test_advisory_lengths_flag_without_rejecting(spark):
    df = make_cleansed_df(
        spark, record(industry="i" * 101), record(entity_name="n" * 151)
    )
    validated_df = validate(df, ValidationRules(advisory_lengths=["industry"]))
    assert validated_df.select("valid_field_lengths", "is_valid").collect() == [
        (False, True),
        (False, False),
    ]


def test_every_record_is_either_accepted_or_rejected(spark):
    rows = make_edge_case_tables()["legacy_entities"]
    validated_df = validate(make_cleansed_df(spark, *rows))
    assert accepted(validated_df).count() + rejected(validated_df).dropna(
        subset="rejection_reasons"
    ).count() == len(rows)


def test_joined_rules_match_inlined_rules(spark, monkeypatch):
    tables = make_edge_case_tables()
    df = make_cleansed_df(spark, *tables["legacy_entities"])
    rules_df = make_df(spark, tables["quality_rules"], TABLE_SCHEMAS["quality_rules"])
    inline_result = to_multiset(
        rule_sets.find_rule_violations(df, rules_df, ["entity_id"])
    )
    monkeypatch.setattr(rule_sets, "MAX_INLINE_RULES", 2)
    assert (
        inline_result
        and to_multiset(rule_sets.find_rule_violations(df, rules_df, ["entity_id"]))
        == inline_result
    )


def test_latest_fix_is_applied_and_cleansed(spark):
    early = datetime(2025, 1, 1, tzinfo=UTC)
    late = datetime(2025, 1, 2, tzinfo=UTC)
    fixes = [
        (1, " 1", "status", "Pending", late),
        (2, "1", "status", " n ", late),
        (3, "1", "status", "Closed", early),
        (4, "1", "incorporation_date", "3/4/75", early),
        (5, "1", "industry", None, early),
        (6, "1", "country", "Germany", early),
    ]
    fixed = apply_fixes(
        make_cleansed_df(spark, record()),
        make_df(spark, fixes, TABLE_SCHEMAS["steward_fixes"]),
    ).first()
    assert (fixed.status, fixed.incorporation_date, fixed.industry) == (
        "Inactive",
        date(1975, 3, 4),
        None,
    )
    assert (fixed.country_code, fixed.fixes_applied) == ("CA", 3)


def test_sample_has_exact_stratum_sizes_and_ignores_row_order(spark, tmp_path):
    rows = make_edge_case_tables()["legacy_entities"]
    data_dir = write_tables(tmp_path / "forward", legacy_entities=rows)
    reversed_dir = write_tables(tmp_path / "backward", legacy_entities=rows[::-1])
    sample = sample_quarantine_for_review(spark, data_dir, size=3).collect()
    quarantine = (
        build_stages(spark, data_dir)
        .rejected.select(*LABEL_COLUMNS, "rejection_reasons")
        .collect()
    )

    strata = Counter(row.rejection_reasons for row in quarantine)
    assert min(strata.values()) < 3 < max(strata.values())
    assert Counter(row[-2:] for row in sample) == {
        (reasons, size): min(size, 3) for reasons, size in strata.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(quarantine)
    assert to_multiset(
        sample_quarantine_for_review(spark, reversed_dir, size=3)
    ) == Counter(sample)
    assert to_multiset(
        sample_quarantine_for_review(spark, data_dir, size=3, seed=1)
    ) != Counter(sample)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    # In each of 400 strata, 15 of the 20 rows are identical.
    df = spark.range(8_000).selectExpr(
        "id DIV 20 AS stratum", "greatest(id % 20, 14) AS value"
    )
    sample_df = stratified_sample(df, ["stratum"], size=5, seed=3)
    assert 0.71 < sample_df.agg(F.avg(F.expr("int(value = 14)"))).first()[0] < 0.79
