"""Test rerunning jobs into the same output directory and running them with non-default rules."""

import json
from collections import Counter

import pytest
from regsift.queries.dedup import dedup_by_surviving_ids
from regsift.queries.learning import impute_missing_industry
from regsift.queries.reports import record_dispositions
from regsift.queries.validation import validate_with_rule_sets
from regsift.settings import RULES_CONF_KEY
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, collect_column, record, write_tables


@pytest.fixture
def use_rules(configure, tmp_path):
    def set_rules(**rules):
        (tmp_path / "rules.json").write_text(json.dumps(rules))
        configure({RULES_CONF_KEY: str(tmp_path / "rules.json")})

    return set_rules


@pytest.mark.parametrize(
    "job", [dedup_by_surviving_ids, validate_with_rule_sets, impute_missing_industry]
)
def test_rerun_into_same_output_dir_is_idempotent(spark, tmp_path, job):
    input_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    output_dir = str(tmp_path / "out")
    assert (
        to_multiset(job(spark, input_dir, output_dir))
        == to_multiset(job(spark, input_dir, output_dir))
        != {}
    )


def test_dispositions_respect_keep_rule_and_require_composite_strategy(
    spark, tmp_path, use_rules
):
    input_dir = write_tables(
        tmp_path / "data",
        legacy_entities=[record(), record(entity_id="2", entity_type=None)],
    )
    use_rules(dedup={"keep": "last"})
    assert Counter(
        collect_column(record_dispositions(spark, input_dir), "disposition")
    ) == {"duplicate": 1, "rejected": 1}
    use_rules(dedup={"strategy": "exact_match"})
    with pytest.raises(ValueError, match="composite"):
        record_dispositions(spark, input_dir)
