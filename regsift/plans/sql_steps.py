"""Run user-defined SQL against named pipeline stages.

A step is one Spark SQL query. Reference values as ``:name`` and relations as ``IDENTIFIER(:name)``. Spark
binds parameters after parsing, so quotes in a value need no escaping. Declare a parameter's default
as a TOML value in a comment line::

    -- default updated_since = 2024-01-01
"""

import re
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regsift.plans.stages import Stages

_PARAMETER_DEFAULT_PATTERN = re.compile(
    r"^\s*--\s*default\s+(\w+\s*=.*)$", re.MULTILINE
)


def get_stage_relations(stages: Stages) -> dict[str, DataFrame]:
    """Return the migration stages keyed by the view names available to SQL steps."""
    return {
        "entities_raw": stages.raw,
        "entities_clean": stages.cleaned,
        "entities_deduplicated": stages.survivors,
        "entities_validated": stages.validated,
        "entities_transformed": stages.accepted,
        "entities_rejected": stages.rejected,
    }


@contextmanager
def _temp_views(
    spark: SparkSession, relations: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temp views for query analysis and drop them on exit so they don't leak into the session."""
    created_views = []
    try:
        for name, df in relations.items():
            df.createTempView(name)
            created_views.append(name)
        yield
    finally:
        for name in created_views:
            spark.catalog.dropTempView(name)


def run_step(
    spark: SparkSession,
    sql: str,
    relations: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return a step's result as a lazy DataFrame. Raise ValueError if a parameter has no value or default."""
    defaults = tomllib.loads("\n".join(_PARAMETER_DEFAULT_PATTERN.findall(sql)))
    try:
        with _temp_views(spark, relations):
            return spark.sql(sql, args={**defaults, **(parameters or {})})
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise ValueError(
            f"the step's parameter {name} has neither a value nor a default"
        ) from error


def run_folder(
    spark: SparkSession,
    folder: str | Traversable,
    relations: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a folder's ``.sql`` files in name order and return the last result.

    Later steps can query each result as a view named after its file, without the numeric prefix, so
    ``10_active.sql`` becomes ``active``. Spark optimizes all steps as a single plan.
    """
    entries = (Path(folder) if isinstance(folder, str) else folder).iterdir()
    sql_files = sorted(
        (entry for entry in entries if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    if not sql_files:
        raise FileNotFoundError(f"no .sql files in {folder}")
    relations = dict(relations)
    for sql_file in sql_files:
        result_df = run_step(
            spark, sql_file.read_text(encoding="utf-8"), relations, parameters
        )
        stem = sql_file.name.removesuffix(".sql")
        relations[
            re.sub(r"\W", "_", stem.lstrip("0123456789_- ") or f"step_{stem}")
        ] = result_df
    return result_df
