"""End-to-end migration job: read, clean, deduplicate, validate, load, quarantine and report."""

import logging
import uuid
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from regsift import files
from regsift.operators.changes import change_log
from regsift.operators.deliveries import exceeds_reject_threshold
from regsift.operators.duplicates import build_audit_trail
from regsift.operators.register import id_crosswalk, unknown_companies
from regsift.operators.reporting import (
    COUNTER_COLUMNS,
    build_quality_report,
    compute_run_counters,
    summary,
    with_counter_columns,
)
from regsift.operators.validation import accepted, get_enabled_checks, rejected
from regsift.plans.maintenance import verify_arrival
from regsift.plans.progress import ProgressTracker
from regsift.plans.stages import Stages
from regsift.schema import CLEAN_SCHEMA, CROSSWALK_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA
from regsift.settings import MigrationSettings, Source
from regsift.sinks.csv_copies import (
    CsvCopy,
    get_audit_copy,
    get_quarantine_copy,
    format_run_timestamp,
)
from regsift.sinks.folder_table import FolderTable, validate_tag
from regsift.sinks.jdbc import JdbcRegister
from regsift.sinks.register import FolderRegister, Register
from regsift.sinks.reports import (
    log_record_counts,
    get_text_report_path,
    write_report,
    append_run_rows,
)
from regsift.sources.exports import ExportFolder

log = logging.getLogger(__name__)

STEPS = ("process", "load", "quarantine", "audit", "report")


class RejectThresholdExceeded(RuntimeError):
    """Raised when a run's rejection rate is too high for it to be loaded."""


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw source records for a migration."""
    if source.format == "csv":
        return ExportFolder(spark, source.path, source.csv, source.in_parts).records()
    if source.format == "folder_table":
        return FolderTable(spark, source.path, SOURCE_SCHEMA).read()
    return spark.read.format(source.format).load(source.path)


def open_register(spark: SparkSession, settings: MigrationSettings) -> Register:
    """Open the configured register with the length limits that validation enforces."""
    limits = {} if settings.compat else settings.rules.validation.enforced_lengths
    if settings.database:
        return JdbcRegister(spark, settings.database, limits)
    return FolderRegister(spark, settings.folder("register"), limits)


class Migration:
    """A single migration run. Rerunning with the same run ID resumes where it stopped.

    The first step persists the validated survivors, so the source is shuffled once and every attempt
    builds the register, quarantine and report from the same rows. Only audit trails and a restart
    under ``compat`` reread the source. A step interrupted after its write but before being marked done
    is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: MigrationSettings,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.rules = settings.effective_rules
        self.run_id = run_id or uuid.uuid4().hex
        validate_tag(self.run_id)
        self.progress = ProgressTracker(
            spark, f"{settings.folder('runs')}/{self.run_id}"
        )
        self.register = open_register(spark, settings)
        flag_fields = [
            f"{check.flag} boolean"
            for check in get_enabled_checks(self.rules.validation)
        ]
        schema = ", ".join(
            [
                CLEAN_SCHEMA,
                *flag_fields,
                "is_valid boolean",
                *[f"{name} bigint" for name in COUNTER_COLUMNS],
            ]
        )
        self.survivors = FolderTable(spark, f"{self.progress.folder}/survivors", schema)

    def run(self, until: str = STEPS[-1]) -> list[str]:
        """Run the pending steps up to and including ``until`` and return their names. Errors propagate."""
        actions = dict(
            zip(
                STEPS,
                (
                    self._process,
                    self._load,
                    self._quarantine,
                    self._audit,
                    self._report,
                ),
            )
        )
        completed_steps = self.finished_steps()
        pending_steps = [
            step
            for step in STEPS[: STEPS.index(until) + 1]
            if step not in completed_steps
        ]
        start_time = self.run_time
        self.progress.require_unchanged("rules", asdict(self.rules))
        for step in pending_steps:
            log.info("run %s, started %s: %s", self.run_id, start_time, step)
            actions[step]()
            self.progress.mark_done(step)
        return pending_steps

    def finished_steps(self) -> list[str]:
        """Return the steps completed by this or an earlier attempt."""
        return [step for step in STEPS if self.progress.is_done(step)]

    def is_complete(self) -> bool:
        """Return whether all outputs are written. A run with any unfinished step is incomplete."""
        return len(self.finished_steps()) == len(STEPS)

    @cached_property
    def run_time(self) -> datetime:
        """The start time of the first attempt, used to name the run's outputs across all attempts."""
        return datetime.fromisoformat(
            self.progress.noted("started", lambda: datetime.now(UTC).isoformat())
        )

    @property
    def quarantine(self) -> CsvCopy:
        """The run's rejected records."""
        root = self.settings.folder("quarantine")
        return get_quarantine_copy(
            self.spark, root, self.run_time, date_format=self.settings.date_format
        )

    def crosswalk(self) -> DataFrame:
        """Return the mapping from source IDs to register IDs. Requires the ``id_crosswalk`` audit trail."""
        crosswalk_table = FolderTable(
            self.spark,
            f"{self.settings.folder('audit')}/id_crosswalk",
            CROSSWALK_SCHEMA,
        )
        return crosswalk_table.read_write(format_run_timestamp(self.run_time))

    def report_page(self) -> str:
        """Return the quality report of a completed run as text."""
        return files.read_text(
            self.spark,
            get_text_report_path(self.settings.folder("reports"), self.run_time),
        )

    @cached_property
    def _stages(self) -> Stages:
        return Stages(read_source(self.spark, self.settings.source), self.rules)

    @cached_property
    def _counters(self) -> DataFrame:
        """One row of counters for the log, quality gate and report. Set by ``_process``; recomputed only on restart."""
        source_df = (
            with_counter_columns(self._stages.cleaned_with_raw)
            if self.rules.dedup.drops_whole_groups
            else None
        )
        return self.spark.createDataFrame(
            compute_run_counters(
                self.survivors.read(), self.rules.validation, source_df
            ).toArrow()
        )

    def _process(self) -> None:
        if self.survivors.has("validated"):
            return
        if self.settings.require_records and self._stages.raw.isEmpty():
            raise ValueError(f"the source {self.settings.source.path} has no records")
        write = partial(self.survivors.replace, tag="validated")
        counters_df = compute_run_counters(
            self._stages.tallied,
            self.rules.validation,
            self._stages.source_tallies,
            write,
        )
        self._counters = self.spark.createDataFrame(counters_df.toArrow())

    def _load(self) -> None:
        log_record_counts(summary(self._counters).first())
        self._hold_if_too_many_rejects()
        self.register.create()
        if self.settings.verify or "id_crosswalk" in self.settings.audit:
            count_before, last_id = self.progress.noted(
                "register_before", self.register.size_and_last_id
            )
        self.register.append(self._rows_to_load(), f"migration-{self.run_id}")
        if self.settings.verify:
            verify_arrival(
                self.register,
                self._rows_to_load(known_up_to=last_id),
                count_before,
                last_id,
            )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "after loading: %d records in the register",
                self.register.size_and_last_id()[0],
            )

    def _hold_if_too_many_rejects(self) -> None:
        """Raise if the reject threshold is exceeded, writing the quarantine first to show why.

        The run can be resumed under the same ID with a higher threshold.
        """
        threshold = self.settings.max_rejected_percent
        if (
            threshold is not None
            and not summary(self._counters)
            .filter(exceeds_reject_threshold(threshold))
            .isEmpty()
        ):
            self._quarantine()
            raise RejectThresholdExceeded(
                f"nothing was loaded, as over {threshold}% are rejected; see {self.quarantine.path}"
            )

    def _rows_to_load(self, known_up_to: int | None = None) -> DataFrame:
        """Return the valid survivors. In "new_only" mode, exclude registered companies (up to ID ``known_up_to``)."""
        valid_df = accepted(self.survivors.read())
        if self.settings.load == "append":
            return valid_df
        existing_df = self.register.read()
        return unknown_companies(
            valid_df,
            (
                existing_df
                if known_up_to is None
                else existing_df.filter(existing_df.entity_id <= known_up_to)
            ),
        )

    def _quarantine(self) -> None:
        self.quarantine.write(
            rejected(self.survivors.read(), rules=self.rules.validation)
        )

    def _audit(self) -> None:
        folder = self.settings.folder("audit")
        enabled_audits = self.settings.audit
        if "processed_data" in enabled_audits:
            processed_df = self.survivors.read().select(*SOURCE_COLUMNS, "is_valid")
            get_audit_copy(
                self.spark, folder, self.run_time, date_format=self.settings.date_format
            ).write(processed_df)
        if "change_log" in enabled_audits:
            append_run_rows(
                change_log(self._stages.cleaned_with_raw),
                f"{folder}/change_log",
                self.run_time,
            )
        if "removed_duplicates" in enabled_audits:
            append_run_rows(
                build_audit_trail(self._stages.cleaned),
                f"{folder}/removed_duplicates",
                self.run_time,
            )
        if "id_crosswalk" in enabled_audits:
            _, last_id = self.progress.noted(
                "register_before", self._refuse_late_crosswalk
            )
            crosswalk_df = id_crosswalk(
                self._stages.cleaned, self.register.read(), last_id
            )
            append_run_rows(crosswalk_df, f"{folder}/id_crosswalk", self.run_time)

    def _refuse_late_crosswalk(self) -> NoReturn:
        raise ValueError(
            f"run {self.run_id} was loaded without id_crosswalk, so its own rows are not known"
        )

    def _report(self) -> None:
        write_report(
            build_quality_report(self._counters, self.rules.validation),
            self.settings.folder("reports"),
            self.run_time,
        )
