import json

import pytest

from regsift import catalog
from regsift.cli import main
from regsift.sinks.extracts import ExtractPublisher
from regsift.sinks.folder_table import FolderTable
from regsift.sources.tables import table_path
from regsift.streaming.routing import ExportRouter
from tests.odd_tables import START
from tests.support import HEADER, collect_column, csv_line, record, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join([HEADER, csv_line(), "2,Cut Short"])
    )
    return str(tmp_path / "inbox")


def migrate(tmp_path, source):
    (tmp_path / "settings.json").write_text(
        json.dumps({"source": {"path": source}, "output": str(tmp_path / "out")})
    )
    return main(["migrate", str(tmp_path / "settings.json")])


def test_migrate_prints_report(tmp_path, inbox, capsys):
    assert migrate(tmp_path, inbox) == 0
    assert "Missing required fields" in capsys.readouterr().out


def test_read_failure_returns_nonzero_exit_code(tmp_path):
    assert migrate(tmp_path, str(tmp_path / "absent")) == 1


def test_sql_runs_custom_steps_on_configured_source(spark, tmp_path, inbox):
    (tmp_path / "settings.json").write_text(
        json.dumps({"source": {"path": inbox}, "output": "unused"})
    )
    (tmp_path / "short.sql").write_text(
        "SELECT entity_name FROM entities_clean WHERE length(entity_name) < :below"
    )
    args = [
        str(tmp_path / "settings.json"),
        str(tmp_path),
        "--set",
        "below=10",
        "--save",
        str(tmp_path / "names"),
    ]
    assert main(["sql", *args]) == 0
    assert spark.read.parquet(str(tmp_path / "names")).collect() == [("Cut Short",)]


def test_intake_prints_new_file_count(tmp_path, inbox, capsys):
    assert main(["intake", inbox, str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == "1 new files\n"


def test_watch_routes_available_files(spark, tmp_path, inbox):
    assert main(["watch", "route-exports", inbox, str(tmp_path / "out")]) == 0
    assert ExportRouter(spark, str(tmp_path / "out")).counts_per_file().collect() == [
        ("a.csv", 2, 1, 1, 1)
    ]


def test_intake_and_watch_accept_csv_options(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    text = "\n".join([HEADER, csv_line(entity_name="Müller")]).replace(",", ";")
    (tmp_path / "inbox" / "a.csv").write_text(text, encoding="latin-1")
    args = [
        str(tmp_path / "inbox"),
        str(tmp_path / "out"),
        "--delimiter",
        ";",
        "--encoding",
        "iso-8859-1",
    ]
    assert (
        main(["intake", *args])
        == main(["watch", "route-exports", *args, "--no-header"])
        == 0
    )
    assert FolderTable(
        spark, str(tmp_path / "out" / "raw"), "entity_name string"
    ).read().collect() == [("Müller",)]
    routed_df = ExportRouter(spark, str(tmp_path / "out")).routed()
    assert sorted(collect_column(routed_df, "entity_name")) == ["EntityName", "Müller"]


def test_run_saves_job_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", legacy_entities=[record(), record()])
    assert (
        main(["run", "dedup_entities", data_dir, "--save", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_jobs_lists_each_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.jobs())
    assert all(line.endswith(".") for line in lines)


def test_intake_and_normalize_read_csv_format_from_settings_file(
    spark, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(csv_line().replace(",", "|"))
    source = {"path": "unused", "csv": {"header": False, "delimiter": "|"}}
    (tmp_path / "inbox.json").write_text(
        json.dumps({"source": source, "output": "unused"})
    )
    args = [
        str(tmp_path / "inbox"),
        str(tmp_path / "taken"),
        "--settings",
        str(tmp_path / "inbox.json"),
    ]
    assert main(["intake", *args]) == main(["normalize", *args]) == 0
    assert capsys.readouterr().out == "1 new files\n1 records\n"
    for table_name in ("raw", "records"):
        table = FolderTable(
            spark, str(tmp_path / "taken" / table_name), "entity_name string"
        )
        assert table.read().collect() == [("Harbour Mills Ltd",)]


def test_gate_merge_withdraw_and_publish_end_to_end(spark, tmp_path, inbox):
    update_row = record(
        update_id=1, source_system="portal", received_at=START, entity_name="Renamed"
    )
    updates_path = table_path(
        write_tables(tmp_path / "data", entity_updates=[update_row]), "entity_updates"
    )
    settings_path = str(tmp_path / "settings.json")
    day = START.date().isoformat()
    assert main(["gate", updates_path, str(tmp_path / "gated")]) == 0
    assert (
        FolderTable(spark, str(tmp_path / "gated" / "target"), "entity_name string")
        .read()
        .count()
        == 1
    )
    assert migrate(tmp_path, inbox) == main(["merge", settings_path, updates_path]) == 0
    assert main(["withdraw", settings_path, "portal", day, day]) == 0
    assert main(["publish", settings_path, "--date-format", "d/M/yyyy"]) == 0
    published_df = ExtractPublisher(spark, str(tmp_path / "out" / "extracts")).read()
    assert published_df.select("entity_name", "last_update").collect() == [
        ("Harbour Mills Ltd", "15/6/2022")
    ]
