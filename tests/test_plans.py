"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from regsift import catalog
from regsift.queries.inputs import build_stages

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["flag_validation_rules", "apply_value_mappings", "validate_with_rule_sets"]
)
def test_row_level_jobs_use_one_scan_and_no_shuffle(spark, folder, explain, name):
    plan = explain(catalog.jobs()[name](spark, folder))
    assert plan.count("FileScan") == 1
    assert " Exchange " not in plan and "Python" not in plan


def test_scan_prunes_unused_columns(spark, folder, explain):
    plan = explain(catalog.jobs()["clean_contact_emails"](spark, folder))
    assert "ReadSchema: struct<entity_id:string,contact_email:string>" in plan


def test_migration_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, folder, explain
):
    plan = explain(build_stages(spark, folder).tallied)
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (1, 1)
    assert "partial_min" in plan.split(" Exchange ")[1]


def test_migration_codegen_stays_under_jit_method_size_limit(spark, folder, explain):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain(build_stages(spark, folder).tallied, "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize(
    "name",
    ["run_summary", "unmapped_values", "dedup_summary", "sample_quarantine_for_review"],
)
def test_reports_scan_source_once(spark, folder, explain, name):
    plan = explain(catalog.jobs()[name](spark, folder), "formatted")
    assert plan.count("legacy_entities.parquet") == 1
