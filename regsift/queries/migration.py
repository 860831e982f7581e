"""The end-to-end migration and its variants."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.register import load_difference
from regsift.operators.validation import within_length_limits
from regsift.plans.migration import Migration
from regsift.plans.stages import Stages
from regsift.queries.inputs import read_legacy_entities, build_stages
from regsift.schema import BUSINESS_COLUMNS, SOURCE_COLUMNS
from regsift.settings import (
    MigrationSettings,
    Source,
    get_session_database,
    get_session_date_format,
    get_session_rules,
)
from regsift.sinks.csv_copies import get_audit_copy
from regsift.sources.exports import restore_exports
from regsift.sources.tables import read_table, table_path
from regsift.workspace import new_temp_path, create_temp_dir


def _build_legacy_source(folder: str) -> Source:
    return Source(table_path(folder, "legacy_entities"), "parquet")


def _build_settings(
    spark: SparkSession, source: Source, output: str | None, compat: bool = False
) -> MigrationSettings:
    output = output or new_temp_path(spark, "migration")
    database = get_session_database(spark)
    rules = get_session_rules(spark)
    return MigrationSettings(
        source,
        output,
        database,
        rules,
        compat=compat,
        date_format=get_session_date_format(spark),
    )


def _migrate(spark: SparkSession, settings: MigrationSettings) -> DataFrame:
    migration = Migration(spark, settings)
    migration.run()
    return migration.register.read().select(*BUSINESS_COLUMNS)


def migrate_entities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate the legacy export, writing the register, quarantine and report, and return the register rows."""
    return _migrate(spark, _build_settings(spark, _build_legacy_source(folder), output))


def migrate_csv_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV exports and migrate all of them in one run, deduplicating across files."""
    exports = restore_exports(
        read_table(spark, folder, "export_lines"), create_temp_dir(spark, "inbox")
    )
    return _migrate(
        spark,
        _build_settings(
            spark, Source(exports.path, "csv", exports.csv, exports.in_parts), output
        ),
    )


def migrate_entities_compat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate in compatibility mode for comparison with earlier loads, flagging rows that exceed length limits."""
    loaded_df = _migrate(
        spark, _build_settings(spark, _build_legacy_source(folder), output, compat=True)
    )
    return loaded_df.withColumn("fits_target", within_length_limits())


def compare_with_compat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that differ between a compatibility-mode load and a load under the current rules."""
    current_stages = build_stages(spark, folder)
    compat_stages = Stages(
        current_stages.raw, current_stages.rules.compatible_with_earlier_loads()
    )
    return load_difference(compat_stages.accepted, current_stages.accepted)


def migrate_without_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid, deduplicated records without cleansing. ``Stages`` also exposes rejected records and counts."""
    return Stages(
        read_legacy_entities(spark, folder), get_session_rules(spark), cleansing=False
    ).accepted


def resume_interrupted_migration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: stop after the load step, restart twice, and return the loaded and quarantined rows."""
    settings = _build_settings(spark, _build_legacy_source(folder), output)
    run_id = "recovery-rehearsal"
    Migration(spark, settings, run_id).run(until="load")
    Migration(spark, settings, run_id).run()
    completed_run = Migration(spark, settings, run_id)
    if repeated_steps := completed_run.run():
        raise RuntimeError(
            f"a finished run repeated the steps {', '.join(repeated_steps)}"
        )
    loaded_df = completed_run.register.read().selectExpr(
        "'target' AS destination", *BUSINESS_COLUMNS
    )
    rejected_df = (
        completed_run.quarantine.read()
        .selectExpr("'quarantine' AS destination", "*")
        .drop("entity_id")
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def build_id_crosswalk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_id: str = "legacy-load",
) -> DataFrame:
    """Load new companies and map every legacy ID to its company's row in the register.

    The register is initialized from ``loaded_entities``. Each ``run_id`` is loaded only once per ``output``.
    """
    settings = replace(
        _build_settings(spark, _build_legacy_source(folder), output),
        load="new_only",
        audit=["id_crosswalk"],
    )
    migration = Migration(spark, settings, run_id)
    migration.register.create(read_table(spark, folder, "loaded_entities"))
    migration.run()
    return migration.crosswalk()


def write_audit_copy(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write all deduplicated records and their validation results to a CSV audit copy, and read it back."""
    output = output or new_temp_path(spark, "processed")
    audit_copy = get_audit_copy(
        spark,
        output,
        run_time or datetime.now(UTC),
        date_format=get_session_date_format(spark),
    )
    audit_copy.write(
        build_stages(spark, folder).validated.select(*SOURCE_COLUMNS, "is_valid")
    )
    return audit_copy.read()
