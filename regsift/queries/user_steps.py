"""Run user-defined SQL against the migration stages, with examples in the ``steps`` folder."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from regsift.plans.sql_steps import get_stage_relations, run_folder, run_step
from regsift.queries.inputs import cleaned, build_stages

DEFAULT_STEPS_FOLDER = resources.files(__package__) / "steps"


def run_parameterized_sql_step(
    spark: SparkSession, folder: str, wanted_status: str = "Active"
) -> DataFrame:
    """Count recently updated records per country using a SQL step with explicit and default parameters."""
    sql = (DEFAULT_STEPS_FOLDER / "status_by_country.sql").read_text(encoding="utf-8")
    parameters = {"relation": "entities_clean", "wanted_status": wanted_status}
    return run_step(spark, sql, {"entities_clean": cleaned(spark, folder)}, parameters)


def run_sql_step_folder(
    spark: SparkSession, folder: str, steps: str | None = None
) -> DataFrame:
    """Run a folder of SQL steps and return the last result (default: stale and unreachable companies per country)."""
    return run_folder(
        spark,
        steps or DEFAULT_STEPS_FOLDER / "country_overview",
        get_stage_relations(build_stages(spark, folder)),
    )
