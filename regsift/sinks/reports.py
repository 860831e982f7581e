"""Write run outputs: audit trails, metrics, and the quality report as a table and as plain text."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regsift import files
from regsift.sinks.csv_copies import format_run_timestamp
from regsift.sinks.folder_table import FolderTable

log = logging.getLogger(__name__)

RECORD_COUNT_METRICS = (
    "total_records",
    "duplicate_records",
    "valid_records",
    "rejected_records",
)


def log_record_counts(counts: Row) -> None:
    """Log the record count after each stage, given a row containing ``RECORD_COUNT_METRICS``."""
    total, duplicates, valid, rejected = (counts[name] for name in RECORD_COUNT_METRICS)
    log.info("after reading: %d records", total)
    log.info(
        "after deduplication: %d records, %d removed", total - duplicates, duplicates
    )
    log.info("after validation: %d records, %d rejected", valid, rejected)


def append_run_rows(df: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Idempotently append a run's rows, with their ``run_time``, to a history table and return the written rows."""
    history_table = FolderTable(df.sparkSession, path, df.schema)
    run_tag = format_run_timestamp(run_time)
    history_table.append(df.withColumn("run_time", F.lit(run_time)), run_tag)
    return history_table.read_write(run_tag)


def write_metrics(metrics_df: DataFrame, path: str) -> None:
    """Log a single-row metrics DataFrame and write it to a JSON file."""
    metrics_json = json.dumps(metrics_df.first().asDict())
    log.info("%s: %s", path, metrics_json)
    files.write_text(metrics_df.sparkSession, path, metrics_json)


def write_report(
    report_df: DataFrame, output_dir: str, run_time: datetime
) -> DataFrame:
    """Append the report to ``<output_dir>/rows``, write a text copy, log the summary, and return the written rows."""
    written_df = append_run_rows(report_df, f"{output_dir}/rows", run_time)
    # Safe to collect: a report has a few dozen rows regardless of input size.
    rows = written_df.collect()
    files.write_text(
        report_df.sparkSession,
        get_text_report_path(output_dir, run_time),
        render_report(rows, run_time),
    )
    log.info(
        ", ".join(
            f"{metric} {value:.15g}"
            for section, metric, value in rows
            if section == "summary"
        )
    )
    return written_df


def get_text_report_path(output_dir: str, run_time: datetime) -> str:
    """Return the path of a run's text report."""
    return f"{output_dir}/quality_report_{format_run_timestamp(run_time)}.txt"


def render_report(rows: Iterable[Row], run_time: datetime) -> str:
    """Render the report as text: summary, fixes, rejection reasons by descending count, and before/after counts."""
    sections: dict[str, dict[str, float]] = defaultdict(dict)
    for section, metric, value in rows:
        sections[section][metric] = value

    def format_metrics(metrics: Iterable[tuple[str, float]]) -> list[str]:
        return [
            f"{name:<34}{value:>16,.{2 if name == 'success_rate' else 0}f}"
            for name, value in metrics
        ]

    comparison = [f"{'':<34}{'before':>16}{'after':>16}{'change':>16}{'%':>9}"]
    for name, before in sections["before"].items():
        after = sections["after"][name]
        rel_change = (after - before) / before if before else 0
        comparison.append(
            f"{name:<34}{before:>16,.0f}{after:>16,.0f}{after - before:>+16,.0f}{rel_change:>+9.1%}"
        )

    blocks = {
        "Summary": format_metrics(sections["summary"].items()),
        "Fixes applied": format_metrics(sections["fixes"].items()),
        "Rejection reasons": format_metrics(
            sorted(sections["reasons"].items(), key=lambda item: (-item[1], item[0]))
        ),
        "Records and filled values": comparison,
    }
    body = [
        "\n  ".join([title, *(lines or ["none"])]) for title, lines in blocks.items()
    ]
    return (
        "\n\n".join(
            [f"Quality report of the run at {run_time:%Y-%m-%d %H:%M:%S %Z}", *body]
        )
        + "\n"
    )
