"""Migration settings, loaded from a TOML, JSON or YAML file or from the Spark session config."""

import json
import os
import tomllib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from pathlib import Path
from string import Template
from typing import Any, get_args

from pyspark.sql import SparkSession

from regsift.operators.deliveries import validate_percentage
from regsift.rules import Rules, require_choice
from regsift.sinks.csv_copies import ISO_DATE
from regsift.sinks.jdbc import Database
from regsift.sources.exports import CsvFormat

OUTPUT_FOLDERS = (
    "register",
    "quarantine",
    "reports",
    "audit",
    "runs",
    "journal",
    "extracts",
)
AUDIT_TRAILS = ("processed_data", "change_log", "removed_duplicates", "id_crosswalk")
RULES_CONF_KEY = "spark.regsift.rules"
REGISTER_CONF_KEY = "spark.regsift.register"
DATE_FORMAT_CONF_KEY = "spark.regsift.dateFormat"


@dataclass(frozen=True)
class Source:
    """The migration input: CSV exports, with columns resolved by position, or a table in any
    Spark-readable format, with columns resolved by name. The "folder_table" format reads a
    ``FolderTable``, such as the output of the intake or normalization job."""

    path: str
    format: str = "csv"
    csv: CsvFormat = CsvFormat()
    in_parts: bool = False


@dataclass(frozen=True)
class MigrationSettings:
    """Configuration for a migration run.

    output: root folder for the ``OUTPUT_FOLDERS``, unless overridden in ``folders``.
    database: database containing the register; if unset, the register is a Parquet table.
    load: "append", or "new_only" to skip companies already in the register.
    verify: read the register back after the load and fail unless it grew by exactly the rows written.
    require_records: fail before writing anything if the source is empty.
    max_rejected_percent: fail before loading if the percentage of deduplicated records rejected exceeds this.
    date_format: Spark date pattern for CSV copies and extracts.
    compat: use the legacy load rules and a register without length limits.
    audit: the ``AUDIT_TRAILS`` to write.
    spark: Spark config for the session created by the CLI.
    """

    source: Source
    output: str
    database: Database | None = None
    rules: Rules = Rules()
    load: str = "append"
    verify: bool = False
    compat: bool = False
    audit: Sequence[str] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)
    require_records: bool = False
    date_format: str = ISO_DATE
    max_rejected_percent: float | None = None

    def __post_init__(self) -> None:
        require_choice("load", self.load, ("append", "new_only"))
        for name in self.folders:
            require_choice("a key of folders", name, OUTPUT_FOLDERS)
        for name in self.audit:
            require_choice("an entry of audit", name, AUDIT_TRAILS)
        if self.max_rejected_percent is not None:
            validate_percentage(self.max_rejected_percent)
        dedup = self.effective_rules.dedup
        if "id_crosswalk" in self.audit and dedup.strategy != "composite":
            raise ValueError(
                "id_crosswalk needs the composite strategy, which loads one row per company"
            )
        if "removed_duplicates" in self.audit and (dedup.strategy, dedup.keep) != (
            "composite",
            "most_complete",
        ):
            raise ValueError(
                "removed_duplicates explains only the composite strategy that keeps the most complete"
            )

    def folder(self, name: str) -> str:
        """Return the path for one of the ``OUTPUT_FOLDERS``."""
        return self.folders.get(name, f"{self.output}/{name}")

    @property
    def effective_rules(self) -> Rules:
        """The rules, with ``compat`` applied."""
        return self.rules.compatible_with_earlier_loads() if self.compat else self.rules


def get_session_rules(spark: SparkSession) -> Rules:
    """Load rules from the file configured in ``spark.regsift.rules``, or return the defaults if unset."""
    path = spark.conf.get(RULES_CONF_KEY, None)
    return load_rules(path) if path else Rules()


def get_session_date_format(spark: SparkSession) -> str:
    """Return the pattern configured in ``spark.regsift.dateFormat``, defaulting to the ISO date format."""
    return spark.conf.get(DATE_FORMAT_CONF_KEY, ISO_DATE)


def get_session_database(
    spark: SparkSession, default_url: str | None = None
) -> Database | None:
    """Return the database configured by ``spark.regsift.jdbc.url`` and ``.table``, or None if there is no URL.

    Other ``spark.regsift.jdbc.*`` settings, such as ``user``, become connection properties. If no table
    is configured, each call generates a unique name to keep trial runs isolated.
    """
    prefix = "spark.regsift.jdbc."
    url = spark.conf.get(f"{prefix}url", default_url)
    if not url:
        return None
    jdbc_conf = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    properties = {
        name: value for name, value in jdbc_conf.items() if name not in ("url", "table")
    }
    return Database(
        url, jdbc_conf.get("table", f"entities_{uuid.uuid4().hex[:12]}"), properties
    )


def load_rules(path: str) -> Rules:
    """Load a config file whose sections and keys mirror ``Rules``. Omitted keys use their defaults."""
    return _build_from_dict(Rules, _read_config_file(path))


def load_settings(path: str) -> MigrationSettings:
    """Load a config file whose sections and keys mirror ``MigrationSettings``.

    ``${NAME}`` placeholders in database properties are expanded from environment variables, so
    passwords need not be stored in the file.
    """
    config = _read_config_file(path)
    properties = (config.get("database") or {}).get("properties", {})
    for name, value in properties.items():
        try:
            properties[name] = Template(str(value)).substitute(os.environ)
        except KeyError as error:
            raise ValueError(
                f"database property {name} needs the environment variable {error}"
            ) from None
    return _build_from_dict(MigrationSettings, config)


def _read_config_file(path: str) -> dict[str, Any]:
    text = Path(path).read_text(encoding="utf-8")
    if not path.endswith((".yaml", ".yml")):
        return json.loads(text) if path.endswith(".json") else tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError("YAML settings need PyYAML; install it or use TOML") from error
    return yaml.safe_load(text) or {}


def _build_from_dict(cls: type, config: Mapping[str, Any]) -> Any:
    """Build a settings dataclass instance from nested mappings, raising ``ValueError`` on unknown keys."""
    field_types = {field_def.name: field_def.type for field_def in fields(cls)}
    if unknown_keys := sorted(set(config) - set(field_types)):
        raise ValueError(
            f"unknown settings {', '.join(unknown_keys)}; {cls.__name__} has {', '.join(field_types)}"
        )
    kwargs = {}
    for name, value in config.items():
        nested_cls = next(
            filter(is_dataclass, (field_types[name], *get_args(field_types[name]))),
            None,
        )
        kwargs[name] = (
            _build_from_dict(nested_cls, value)
            if nested_cls and value is not None
            else value
        )
    return cls(**kwargs)
