"""Command-line interface. Exits with status 1 if any read or write fails."""

import argparse
import logging
import tomllib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from logging.handlers import RotatingFileHandler

from pyspark.sql import DataFrame, SparkSession

from regsift import catalog
from regsift.plans.deliveries import DeliveryQualityGate
from regsift.plans.intake import FileIngestion, normalize_exports
from regsift.plans.maintenance import (
    merge_feed,
    purge_reloads,
    release_corrected,
    withdraw_updates,
)
from regsift.plans.migration import Migration, open_register, read_source
from regsift.plans.sql_steps import get_stage_relations, run_folder
from regsift.plans.stages import Stages
from regsift.schema import QUARANTINE_SCHEMA
from regsift.session import build_session
from regsift.settings import (
    RULES_CONF_KEY,
    MigrationSettings,
    load_settings,
    get_session_rules,
)
from regsift.sinks.csv_copies import get_quarantine_copy, read_csv_copy
from regsift.sinks.extracts import ExtractPublisher
from regsift.sinks.journal import UpdateJournal
from regsift.sinks.register import FolderRegister
from regsift.sources.exports import ENCODINGS, CsvFormat, ExportFolder
from regsift.streaming.job import MAX_BYTES_PER_BATCH, read_feed
from regsift.streaming.routing import ExportRouter, UpdateRouter
from regsift.streaming.updates import (
    BestRecordTracker,
    QualityMonitor,
    ChangeDeduplicator,
)

log = logging.getLogger("regsift")

LOG_FILE_BYTES = 10 * 1024 * 1024
LOG_BACKUP_COUNT = 5

STREAM_JOBS = {
    "route-exports": ExportRouter,
    "route-updates": UpdateRouter,
    "best-records": BestRecordTracker,
    "drop-resent": ChangeDeduplicator,
    "daily-quality": QualityMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    _set_up_logging(arguments.log_level, arguments.log_file)
    if "run_id" in arguments:
        log.info("if this run stops, finish it with --run-id %s", arguments.run_id)
    try:
        arguments.command(arguments)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _migrate(arguments: argparse.Namespace) -> None:
    """Run the migration defined in a settings file and print its quality report."""
    settings = load_settings(arguments.settings)
    migration = Migration(build_session(settings.spark), settings, arguments.run_id)
    migration.run()
    print(migration.report_page())


def _release(arguments: argparse.Namespace) -> None:
    """Apply data steward fixes to a run's quarantined records, load the valid ones and re-quarantine the rest."""
    settings = load_settings(arguments.settings)
    spark = build_session(settings.spark)
    quarantine_dir = settings.folder("quarantine")
    date_format = settings.date_format
    reject_sink = get_quarantine_copy(
        spark, quarantine_dir, datetime.now(UTC), "failed_after_fixes", date_format
    )
    quarantined_df = read_csv_copy(
        spark, arguments.quarantine, QUARANTINE_SCHEMA, date_format
    )
    fixes_df = spark.read.parquet(arguments.fixes)
    register = open_register(spark, settings)
    result_df = release_corrected(
        quarantined_df,
        fixes_df,
        register,
        reject_sink,
        arguments.run_id,
        settings.effective_rules,
    )
    print(
        f"{result_df.filter('released').count()} released; the others are in {reject_sink.path}"
    )


def _merge(arguments: argparse.Namespace) -> None:
    """Merge a Parquet table of updates into the register and record them in its journal."""
    settings = load_settings(arguments.settings)
    spark = build_session(settings.spark)
    rejects_path = f"{settings.folder('quarantine')}/rejected_updates"
    register = _open_folder_register(spark, settings)
    updates_df = spark.read.parquet(arguments.updates)
    journal = UpdateJournal(spark, settings.folder("journal"))
    merged_df = merge_feed(
        register,
        updates_df,
        rejects_path,
        arguments.run_id,
        settings.effective_rules,
        journal,
    )
    merged_df.groupBy("action").count().show()


def _withdraw(arguments: argparse.Namespace) -> None:
    """Roll back the merged updates that one sender delivered within an inclusive UTC date range."""
    settings = load_settings(arguments.settings)
    spark = build_session(settings.spark)
    date_range = (arguments.first_day, arguments.last_day)
    register = _open_folder_register(spark, settings)
    journal = UpdateJournal(spark, settings.folder("journal"))
    withdraw_updates(
        register, journal, arguments.sender, *date_range, arguments.run_id
    ).groupBy("action").count().show()


def _gate_deliveries(arguments: argparse.Namespace) -> None:
    """Load each sender's daily delivery of updates in full, unless its rejection rate exceeds the threshold."""
    spark = _build_session_with_rules(arguments.rules)
    quality_gate = DeliveryQualityGate(
        spark,
        arguments.output,
        arguments.max_rejected_percent,
        get_session_rules(spark),
    )
    quality_gate.run(spark.read.parquet(arguments.updates)).groupBy(
        "verdict"
    ).count().show()


def _publish(arguments: argparse.Namespace) -> None:
    """Export the register as delimited files per country, with a manifest, and print the output directory."""
    settings = load_settings(arguments.settings)
    spark = build_session(settings.spark)
    csv_format = _with_csv_options(CsvFormat(), arguments)
    publisher = ExtractPublisher(
        spark,
        settings.folder("extracts"),
        csv_format,
        arguments.date_format or settings.date_format,
    )
    print(publisher.publish(open_register(spark, settings).read()))


def _purge_duplicates(arguments: argparse.Namespace) -> None:
    """Deduplicate the register by company, recording the surviving id for each removed id."""
    settings = load_settings(arguments.settings)
    register = _open_folder_register(build_session(settings.spark), settings)
    deduped_df = purge_reloads(
        register, f"{settings.folder('audit')}/replaced_ids", arguments.run_id
    )
    deduped_df.selectExpr(
        "count(*) AS kept_rows", "sum(removed_rows) AS removed_rows"
    ).show()


def _sql(arguments: argparse.Namespace) -> None:
    """Run a directory of SQL steps against the migration stages without loading the register."""
    settings = load_settings(arguments.settings)
    parameters = tomllib.loads("\n".join(arguments.set))
    spark = build_session(settings.spark)
    stages = Stages(read_source(spark, settings.source), settings.effective_rules)
    _save_or_show(
        run_folder(spark, arguments.steps, get_stage_relations(stages), parameters),
        arguments.save,
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest new CSV files from an inbox into a raw table, quarantining files with an invalid layout."""
    new_file_count = FileIngestion(
        ExportFolder(build_session(), arguments.inbox, _get_inbox_format(arguments)),
        arguments.output,
    ).run()
    print(f"{new_file_count} new files")


def _normalize(arguments: argparse.Namespace) -> None:
    """Map an inbox's CSV files to the standard schema using each file's header, and write the records."""
    spark = build_session()
    encodings_df = (
        spark.read.csv(arguments.encodings, header=True)
        if arguments.encodings
        else None
    )
    inbox = ExportFolder(spark, arguments.inbox, _get_inbox_format(arguments))
    print(f"{normalize_exports(inbox, arguments.output, encodings_df).count()} records")


def _watch(arguments: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in an inbox."""
    spark = _build_session_with_rules(arguments.rules)
    if STREAM_JOBS[arguments.stream] is ExportRouter:
        csv_format = _get_inbox_format(arguments)
        job = ExportRouter(
            spark, arguments.output, get_session_rules(spark), csv_format
        )
        stream_df = ExportFolder(spark, arguments.inbox, csv_format).line_stream(
            MAX_BYTES_PER_BATCH
        )
    else:
        job = STREAM_JOBS[arguments.stream](
            spark, arguments.output, get_session_rules(spark)
        )
        stream_df = read_feed(spark, arguments.inbox)
    job.start(stream_df, arguments.every).awaitTermination()


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a data directory, and save its result or show the first rows."""
    job = catalog.jobs()[arguments.job]
    if arguments.output and not catalog.writes_output(job):
        raise ValueError(
            f"{arguments.job} writes nothing of its own; use --save to keep its result"
        )
    options = {"output": arguments.output} if arguments.output else {}
    _save_or_show(
        job(_build_session_with_rules(arguments.rules), arguments.folder, **options),
        arguments.save,
    )


def _jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:<34}{catalog.get_job_description(job)}")


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)


def _get_inbox_format(arguments: argparse.Namespace) -> CsvFormat:
    base_format = (
        load_settings(arguments.settings).source.csv
        if arguments.settings
        else CsvFormat()
    )
    return _with_csv_options(base_format, arguments)


def _with_csv_options(
    csv_format: CsvFormat, arguments: argparse.Namespace
) -> CsvFormat:
    overrides = {
        "header": arguments.header,
        "delimiter": arguments.delimiter,
        "encoding": arguments.encoding,
    }
    return replace(
        csv_format,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _open_folder_register(
    spark: SparkSession, settings: MigrationSettings
) -> FolderRegister:
    register = open_register(spark, settings)
    if not isinstance(register, FolderRegister):
        raise ValueError(
            "only a register in Parquet files can be rewritten; one in a database is only appended to"
        )
    return register


def _build_session_with_rules(rules_path: str | None) -> SparkSession:
    return build_session({RULES_CONF_KEY: rules_path} if rules_path else {})


def _set_up_logging(level: str, log_path: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_path:
        handlers.append(
            RotatingFileHandler(
                log_path, maxBytes=LOG_FILE_BYTES, backupCount=LOG_BACKUP_COUNT
            )
        )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(level)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="regsift", description="Clean, deduplicate, validate and load records."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument("--log-file", help="also log to this file, which is rotated")
    subparsers = parser.add_subparsers(required=True)
    argument_specs = {
        "settings": {"help": "a TOML, JSON or YAML file"},
        "quarantine": {"help": "the quarantine folder of one run"},
        "fixes": {"help": "a Parquet table of stewards' fixes"},
        "updates": {"help": "a Parquet table of updates"},
        "sender": {"help": "a source_system, spelt exactly"},
        "first_day": {"type": date.fromisoformat, "help": "such as 2025-02-03"},
        "last_day": {"type": date.fromisoformat, "help": "it is included"},
        "steps": {"help": "a folder of .sql files"},
        "inbox": {"help": "the folder that files are delivered to"},
        "output": {"help": "the folder for the job's tables and its progress"},
        "stream": {"choices": STREAM_JOBS},
        "job": {
            "choices": catalog.jobs(),
            "metavar": "job",
            "help": "see 'regsift jobs'",
        },
        "folder": {"help": "the folder with the Parquet tables"},
        "--run-id": {
            "default": uuid.uuid4().hex,
            "help": "a stopped run's id, to finish it",
        },
        "--rules": {"help": "a TOML, JSON or YAML file with rules"},
        "--every": {
            "help": "such as '1 minute'; without it the job stops once it has caught up"
        },
        "--settings": {
            "help": "a migration's settings, whose source.csv describes the files"
        },
        "--delimiter": {"help": "what separates the fields of CSV files"},
        "--encoding": {
            "type": str.upper,
            "choices": ENCODINGS,
            "help": "that of CSV files",
        },
        "--no-header": {
            "dest": "header",
            "action": "store_const",
            "const": False,
            "help": "files start with a record",
        },
        "--encodings": {
            "help": "a CSV file with the columns file_name and encoding, for files that differ"
        },
        "--date-format": {
            "help": "a Spark pattern such as dd.MM.yyyy, in place of that in the settings"
        },
        "--max-rejected-percent": {
            "type": float,
            "default": 20,
            "help": "hold back deliveries with more rejects",
        },
        "--set": {
            "action": "append",
            "default": [],
            "help": "a parameter in TOML, such as since=2024-01-01",
        },
        "--output": {"help": "the folder for what the job itself writes"},
        "--save": {"help": "store the result as a new Parquet table here"},
    }

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs[argument])

    csv_options = ("--delimiter", "--encoding", "--no-header")
    add_command("migrate", _migrate, "settings", "--run-id")
    add_command("release", _release, "settings", "quarantine", "fixes", "--run-id")
    add_command("merge", _merge, "settings", "updates", "--run-id")
    add_command(
        "withdraw", _withdraw, "settings", "sender", "first_day", "last_day", "--run-id"
    )
    add_command("purge", _purge_duplicates, "settings", "--run-id")
    add_command("publish", _publish, "settings", "--date-format", *csv_options)
    add_command(
        "gate",
        _gate_deliveries,
        "updates",
        "output",
        "--rules",
        "--max-rejected-percent",
    )
    add_command("sql", _sql, "settings", "steps", "--set", "--save")
    add_command("intake", _ingest, "inbox", "output", "--settings", *csv_options)
    add_command(
        "normalize",
        _normalize,
        "inbox",
        "output",
        "--encodings",
        "--settings",
        *csv_options,
    )
    add_command(
        "watch",
        _watch,
        "stream",
        "inbox",
        "output",
        "--rules",
        "--every",
        "--settings",
        *csv_options,
    )
    add_command("run", _run, "job", "folder", "--rules", "--output", "--save")
    add_command("jobs", _jobs)
    return parser
