import json
from datetime import date
from pathlib import Path

import pytest

from regsift import workspace
from regsift.queries.migration import migrate_entities
from regsift.rules import DedupRules, Rules
from regsift.settings import RULES_CONF_KEY, load_rules, load_settings
from tests.support import record, write_tables

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_password_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.delenv("REGISTER_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="REGISTER_PASSWORD"):
        load_settings(str(EXAMPLES_DIR / "migration.toml"))
    # Dummy password used only by this test.
    monkeypatch.setenv("REGISTER_PASSWORD", "made-up")
    settings = load_settings(str(EXAMPLES_DIR / "migration.toml"))
    assert settings.database.properties["password"] == "made-up"
    assert "made-up" not in repr(settings)


def test_loads_rules_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "rules.yaml").write_text("dedup:\n  keep: last\n")
    assert load_rules(str(tmp_path / "rules.yaml")) == Rules(
        dedup=DedupRules(keep="last")
    )


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ({"dedupe": {}}, "unknown settings dedupe"),
        ({"dedup": {"strategy": "fuzzy"}}, "strategy must be one of"),
        ({"dedup": {"match": {"name_weight": 0.5}}}, "add up to 1"),
        ({"cleansing": {"year_pivot": 1950}}, "two-digit year"),
        (
            {
                "cleansing": {
                    "date_patterns": {
                        "incorporation_date": ["yy"],
                        "last_update": ["yy"],
                    }
                }
            },
            "date pattern",
        ),
        ({"validation": {"required": ["name"]}}, "unknown columns name"),
    ],
)
def test_invalid_rules_raise_on_load(tmp_path, rules, complaint):
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    with pytest.raises(ValueError, match=complaint):
        load_rules(str(tmp_path / "rules.json"))


def test_jobs_use_rules_from_session_config(spark, configure, tmp_path):
    configure({RULES_CONF_KEY: str(EXAMPLES_DIR / "rules.toml")})
    rows = [
        record(status="closed", incorporation_date="3/4/15"),
        record(entity_name="B", last_update="1/1/09"),
    ]
    loaded_df = migrate_entities(spark, write_tables(tmp_path, legacy_entities=rows))
    assert loaded_df.select("status", "incorporation_date").collect() == [
        ("Inactive", date(2015, 4, 3))
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)
