"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import UTC, date, datetime

import pytest

from regsift.queries import (
    cleansing,
    dedup,
    mappings,
    matching,
    profiling,
    reports,
    streams,
    validation,
)
from tests.support import (
    BLANK_RECORD,
    make_arrow_table,
    to_multiset,
    record,
    write_tables,
)

LOADED_RECORD = record(
    incorporation_date=date(2010, 5, 12), last_update=date(2022, 6, 15)
)

# One valid company with a duplicate, and four that are rejected for different reasons.
MIXED_COMPANIES = [
    record(),
    record(industry=" "),
    record(registration_number="B2", entity_type=None, contact_email=""),
    record(registration_number="C3", entity_type="Club", status="Closed"),
    record(registration_number="D4", status="Closed", country=None, country_code=None),
    record(registration_number="E5", entity_name="n" * 151),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path / "data", **tables))


def assert_rows_equal(result, schema, *expected_rows):
    assert ", ".join(map(" ".join, result.dtypes)) == schema
    assert to_multiset(result) == to_multiset(make_arrow_table(expected_rows, schema))


def counts(*names):
    return ", ".join(f"{name} bigint" for name in names)


def at(day, hour=12):
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def test_tabs_and_literal_null_strings_count_as_filled(run):
    rows = [
        record(state=state) for state in (None, "", "  ", "\t", "\xa0", "NULL", "NULL")
    ]
    result = run(profiling.profile_source_columns, legacy_entities=rows).filter(
        "column_name IN ('state', 'status')"
    )
    count_fields = counts(
        "total_records",
        "non_null_count",
        "null_or_empty_count",
        "spaces_only_count",
        "filled_count",
    )
    assert_rows_equal(
        result,
        f"column_name string, {count_fields}",
        ("state", 7, 6, 2, 1, 4),
        ("status", 7, 7, 0, 0, 7),
    )


def test_duplicate_ids_match_as_trimmed_strings_and_null_differs_from_empty(run):
    rows = [
        record(entity_id=entity_id)
        for entity_id in ("17", " 17 ", "0017", "", " ", None, None)
    ]
    rows += [record(entity_id="8", state=state) for state in (None, None, "")]
    result = run(profiling.duplicate_source_ids, legacy_entities=rows)
    assert_rows_equal(
        result,
        f"entity_id string, {counts('row_count', 'version_count')}",
        ("17", 2, 1),
        ("8", 3, 2),
    )


def test_date_is_ambiguous_only_if_day_month_swap_gives_different_valid_date(run):
    raw_dates = ["3/4/21", " 5/5/49 ", "12/31/50", "31/12/20", "2/30/21", " ", None]
    assert_rows_equal(
        run(
            profiling.date_format_census,
            legacy_entities=[record(last_update=raw_date) for raw_date in raw_dates],
        ),
        f"column_name string, pattern string, {counts('value_count', 'ambiguous_count')}, earliest date, latest date",
        (
            "incorporation_date",
            "yyyy-MM-dd",
            7,
            0,
            date(2010, 5, 12),
            date(2010, 5, 12),
        ),
        ("last_update", "M/d/yy", 3, 1, date(1950, 12, 31), date(2049, 5, 5)),
        ("last_update", "d/M/yy", 1, 0, date(2020, 12, 31), date(2020, 12, 31)),
        ("last_update", "unreadable", 1, 0, None, None),
        ("last_update", "missing", 2, 0, None, None),
    )


def test_overflows_are_measured_in_code_points_after_cleansing(run):
    codes = ["ÄÖÜ", " ABC ", "ABE\N{COMBINING ACUTE ACCENT}", "ABCDE", "ABCDE", None]
    rows = [BLANK_RECORD | {"country_code": code} for code in codes]
    result = run(profiling.field_length_overflows, legacy_entities=rows).filter(
        "length_limit IN (3, 150)"
    )
    schema = "column_name string, length_limit int, overflow_rows bigint, longest int"
    assert_rows_equal(
        result, schema, ("country_code", 3, 3, 5), ("entity_name", 150, 0, 0)
    )


def test_integrity_checks_count_ids_and_rows_once(run):
    incoming = [
        *MIXED_COMPANIES,
        record(entity_id="2", registration_number="x" * 51, industry="x" * 101),
    ]
    loaded = [
        LOADED_RECORD | {"entity_id": 1, "entity_type": ""},
        LOADED_RECORD | {"entity_id": 2, "entity_type": None},
    ]
    assert_rows_equal(
        run(
            profiling.target_integrity_checks,
            legacy_entities=incoming,
            loaded_entities=loaded,
        ),
        "data_set string, check_name string, violations bigint, passed boolean",
        ("incoming", "repeated_id", 1, False),
        ("incoming", "null_required", 1, False),
        ("incoming", "over_length", 2, False),
        ("loaded", "repeated_id", 0, True),
        ("loaded", "null_required", 1, False),
        ("loaded", "over_length", 0, True),
    )


def test_usual_country_is_most_frequent_per_state_with_alphabetical_tiebreak(run):
    locations = [
        ("WA", "US"),
        ("WA", "US"),
        ("WA", "AU"),
        ("NT", "CA"),
        ("NT", "AU"),
        *[("NT", None)] * 3,
        (None, "AU"),
    ]
    rows = [
        BLANK_RECORD | {"state_code": state, "country_code": country}
        for state, country in locations
    ]
    schema = "state_code string, country_code string, row_count bigint, usual_country string, usual_rows bigint"
    result = run(profiling.state_country_mismatches, legacy_entities=rows)
    assert_rows_equal(
        result, schema, ("WA", "AU", 1, "US", 2), ("NT", "CA", 1, "AU", 1)
    )


def test_cleansing_change_categories_are_mutually_exclusive(run):
    rows = [
        record(status=" ", country_code=None),
        record(status=" Active"),
        record(status="y"),
        record(status=None),
    ]
    result = run(cleansing.cleansing_change_counts, legacy_entities=rows)
    count_fields = counts(
        "nulled_count",
        "filled_count",
        "trimmed_count",
        "rewritten_count",
        "unchanged_count",
    )
    assert_rows_equal(
        result.filter(
            "column_name IN ('status', 'country_code', 'incorporation_date', 'last_update')"
        ),
        f"column_name string, {count_fields}",
        ("status", 1, 0, 1, 1, 1),
        ("country_code", 0, 1, 0, 0, 3),
        ("incorporation_date", 0, 0, 0, 0, 4),
        ("last_update", 0, 0, 0, 4, 0),
    )


def test_name_mapping_uses_smallest_target_without_chaining(run):
    name_mappings = [
        (" ash ", "elm"),
        ("ASH", " Elm"),
        ("Elm", "Oak"),
        ("Straße", "Road"),
        ("Yew", " "),
        (None, "Fir"),
    ]
    rows = [record(entity_name=name) for name in ("Ash ", "STRASSE", "Yew", " ")]
    assert_rows_equal(
        run(
            mappings.apply_name_mappings,
            legacy_entities=rows,
            name_mappings=name_mappings,
        ),
        "entity_id string, source_name string, entity_name string, mapped boolean",
        ("1", "Ash", "Elm", True),
        ("1", "STRASSE", "Road", True),
        ("1", "Yew", "Yew", False),
        ("1", None, None, False),
    )


def test_mapping_conflicts_ignore_duplicates_but_include_case_variants_and_empty_targets(
    run,
):
    value_mappings = [
        ("status", "y", "Active"),
        ("status", "Y ", "Active"),
        ("state", "x", "NY"),
        ("state", "X", " "),
    ]
    name_mappings = [
        ("Ash", "elm"),
        ("ASH", "Elm"),
        ("ash", "Elm"),
        ("Yew", ""),
        ("Yew", "Fir"),
    ]
    assert_rows_equal(
        run(
            mappings.mapping_conflicts,
            value_mappings=value_mappings,
            name_mappings=name_mappings,
        ),
        f"field_name string, lookup_key string, {counts('entry_count', 'target_count')}, winning_target string",
        ("state", "X", 2, 2, ""),
        ("entity_name", "ASH", 3, 2, "Elm"),
    )


def test_unmapped_share_uses_filled_count_as_denominator(run):
    rows = [
        BLANK_RECORD | {"status": status}
        for status in ("y", "gone", " Gone", "y\t", " ", None)
    ]
    value_mappings = [
        ("status", "Y", "Active"),
        ("state", "gone", "X"),
        ("status", "gone", None),
    ]
    result = run(
        mappings.unmapped_values, legacy_entities=rows, value_mappings=value_mappings
    )
    schema = "field_name string, value string, row_count bigint, share double"
    assert_rows_equal(
        result, schema, ("status", "GONE", 2, 0.5), ("status", "Y\t", 1, 0.25)
    )


def test_cleansing_can_lower_or_raise_completeness_score(run):
    rows = [
        record(
            entity_id=" 1",
            entity_name=" \U00020bb7a ",
            contact_email="none",
            last_update="soon",
            status=" ",
        ),
        record(entity_id="2", entity_name="", country_code=None),
    ]
    schema = "entity_id string, raw_score int, completeness_score int, name_length int"
    assert_rows_equal(
        run(dedup.completeness_scores, legacy_entities=rows),
        schema,
        (" 1", 10, 7, 2),
        ("2", 8, 9, 0),
    )


def test_removed_duplicates_are_counted_by_match_type(run):
    rows = [
        record(),
        record(),
        record(entity_name="Mills"),
        *[record(registration_number=None)] * 2,
    ]
    rows += [BLANK_RECORD] * 4
    count_fields = counts(
        "original_records",
        "final_records",
        "exact_removed",
        "registration_removed",
        "name_removed",
    )
    schema = f"{count_fields}, dedup_rate double, largest_group bigint"
    assert_rows_equal(
        run(dedup.dedup_summary, legacy_entities=rows),
        schema,
        (9, 6, 1, 1, 1, 33.33, 3),
    )


def test_field_conflicts_report_most_frequent_and_survivor_values(run):
    null_fields = {"status": None, "contact_email": None}
    rows = [
        record(industry=None),
        record(industry="Mining", last_update="1/2/20", **null_fields),
    ]
    rows += [record(industry="Banking", last_update="1/2/20", **null_fields)]
    assert_rows_equal(
        run(dedup.duplicate_field_conflicts, legacy_entities=rows),
        "key_kind string, key_value string, column_name string, value_count bigint, commonest_value string, "
        "commonest_rows bigint, kept_value string",
        ("registration", "AB1234567890", "industry", 2, "Banking", 1, None),
        (
            "registration",
            "AB1234567890",
            "last_update",
            2,
            "2020-01-02",
            2,
            "2022-06-15",
        ),
    )


def test_merge_is_flagged_only_below_name_similarity_threshold(run):
    duplicates = [
        record(entity_name=name, status=None)
        for name in ("ABCDExyz", "abcdWXYZ", "abcdWXYZ", None)
    ]
    assert_rows_equal(
        run(
            dedup.flag_doubtful_merges,
            legacy_entities=[record(entity_name="Abcdefgh"), *duplicates],
        ),
        "registration_number string, entity_name string, survivor_name string, name_similarity double, "
        "row_count bigint",
        ("AB1234567890", "abcdWXYZ", "Abcdefgh", 0.5, 2),
    )


def test_registration_number_is_suggested_only_if_name_has_exactly_one(run):
    pairs = [("Ash", "a1"), ("ASH", "A1"), ("ash", "N/A"), ("Ash", None), ("Oak", "D4")]
    pairs += [("Elm", "B2"), ("Elm", "C3"), ("Elm", None)]
    rows = [
        record(entity_name=name, registration_number=number) for name, number in pairs
    ]
    schema = f"name_key string, suggested_number string, {counts('rows_lacking', 'rows_with')}"
    assert_rows_equal(
        run(matching.suggest_registration_numbers, legacy_entities=rows),
        schema,
        ("ASH", "A1", 2, 2),
    )


def test_score_equal_to_threshold_is_predicted_match(run):
    entities = [
        ("1", "ABCD", "1111"),
        ("2", "abcd", "1122"),
        ("3", "ABCX", "1111"),
        ("4", "ABCD", "0000"),
    ]
    rows = [
        record(entity_id=key, entity_name=name, registration_number=number)
        for key, name, number in entities
    ]
    pairs = [
        (1, "1", "2", True),
        (2, "1", "3", False),
        (3, "1", "4", True),
        (4, "1", "9", True),
        (5, "1", "1", None),
    ]
    grid_df = run(
        matching.tune_match_threshold, legacy_entities=rows, reviewed_pairs=pairs
    )
    count_fields = counts("true_positives", "false_positives", "false_negatives")
    assert_rows_equal(
        grid_df.filter("name_weight_pct = 50 AND threshold_pct IN (50, 75, 80, 90)"),
        f"name_weight_pct int, threshold_pct int, {count_fields}, f1 double",
        (50, 50, 2, 1, 0, 0.8),
        (50, 75, 1, 1, 1, 0.5),
        (50, 80, 0, 1, 2, 0.0),
        (50, 90, 0, 0, 2, 0.0),
    )


def test_sole_failures_are_counted_per_rule_set(run):
    rules = [
        (1, "a", "status", "allowed", ["Active", None], None),
        (2, "a", "entity_type", "max_length", None, 4),
        (3, "a", "status", "max_length", None, None),
        (4, "b", "entity_type", "required", None, None),
    ]
    assert_rows_equal(
        run(
            validation.rule_failure_rates,
            legacy_entities=MIXED_COMPANIES,
            quality_rules=rules,
        ),
        f"rule_id bigint, rule_set string, skipped boolean, {counts('failed_rows', 'sole_failures')}, "
        "failure_rate double",
        (1, "a", False, 2, 1, 2 / 6),
        (2, "a", False, 4, 3, 4 / 6),
        (3, "a", True, 0, 0, 0.0),
        (4, "b", False, 1, 1, 1 / 6),
    )


def test_missing_entity_type_is_not_counted_as_invalid_type(run):
    rules = [
        "missing_required",
        "invalid_entity_type",
        "invalid_status",
        "field_length_exceeded",
    ]
    schema = counts(
        "total_records",
        "valid_count",
        "invalid_count",
        *[f"{rule}_count" for rule in rules],
    )
    assert_rows_equal(
        run(validation.rejection_stats, legacy_entities=MIXED_COMPANIES),
        schema,
        (5, 1, 4, 1, 1, 2, 1),
    )


def test_rejection_reasons_are_ranked_by_count_then_name(run):
    assert_rows_equal(
        run(validation.rejection_reason_counts, legacy_entities=MIXED_COMPANIES),
        f"reason string, {counts('record_count', 'only_reason_count')}, position int",
        ("Invalid status value", 2, 1, 1),
        ("Field length exceeded", 1, 1, 2),
        ("Invalid entity type", 1, 0, 3),
        ("Missing required fields", 1, 1, 4),
    )


def test_spaces_count_as_filled_before_migration(run):
    result = run(
        reports.compare_before_after,
        legacy_entities=[row | {"state_code": ""} for row in MIXED_COMPANIES],
    )
    assert_rows_equal(
        result.filter(
            "metric IN ('total_records', 'industry', 'contact_email', 'state_code')"
        ),
        f"metric string, {counts('before_count', 'after_count', 'change')}, change_pct double",
        ("total_records", 6, 1, -5, -83.3),
        ("industry", 6, 1, -5, -83.3),
        ("contact_email", 5, 1, -4, -80.0),
        ("state_code", 0, 1, 1, 0.0),
    )


def test_subtotals_distinguish_null_country_from_grand_total(run):
    count_fields = counts(
        "total_records", "loaded_records", "rejected_records", "duplicate_records"
    )
    assert_rows_equal(
        run(reports.quality_by_country_and_type, legacy_entities=MIXED_COMPANIES),
        f"level string, country_code string, entity_type string, {count_fields}, mean_completeness double",
        ("country_type", "CA", "Company", 3, 1, 1, 1, 29 / 3),
        ("country_type", "CA", None, 1, 0, 1, 0, 8.0),
        ("country_type", "CA", "Club", 1, 0, 1, 0, 10.0),
        ("country_type", None, "Company", 1, 0, 1, 0, 9.0),
        ("country", "CA", None, 5, 1, 3, 1, 9.4),
        ("country", None, None, 1, 0, 1, 0, 9.0),
        ("all", None, None, 6, 1, 4, 1, 56 / 6),
    )


def test_fill_rate_baseline_aggregates_previous_seven_days(run):
    updates = [
        (1, at(1), "Active"),
        (1, at(1), "Active"),
        (2, at(1, 23), " "),
        (3, at(8, 0), "Y"),
        (4, at(9), None),
    ]
    rows = [
        record(update_id=update_id, received_at=ts, status=status)
        for update_id, ts, status in updates
    ]
    assert_rows_equal(
        run(reports.daily_fill_rate_drift, entity_updates=rows).filter(
            "column_name = 'status'"
        ),
        "source_system string, received_day date, column_name string, update_count bigint, fill_rate double, "
        "baseline_rate double",
        (None, date(2025, 1, 1), "status", 2, 0.5, None),
        (None, date(2025, 1, 8), "status", 1, 1.0, 0.5),
        (None, date(2025, 1, 9), "status", 1, 0.0, 1.0),
    )


def test_update_is_classified_by_first_matching_rule(run):
    cases = [
        ({"entity_type": "Club"}, 9, "rejected"),
        ({"registration_number": None}, None, "new"),
        ({"last_update": "1/1/20"}, 9, "unchanged"),
        ({"last_update": None, "status": "Pending"}, 9, "stale"),
        ({"status": "Pending"}, 9, "changed"),
    ]
    updates = [
        record(update_id=update_id, received_at=at(1), **case[0])
        for update_id, case in enumerate(cases)
    ]
    loaded = [
        LOADED_RECORD | {"entity_id": 3, "status": "Pending"},
        LOADED_RECORD | {"entity_id": 9},
    ]
    result = run(
        streams.stream_classify_against_loaded,
        entity_updates=updates * 2,
        loaded_entities=loaded,
    )
    expected = [(update_id, *case[1:]) for update_id, case in enumerate(cases)]
    assert_rows_equal(
        result, "update_id bigint, loaded_id bigint, verdict string", *expected
    )
