"""Persistent run state that lets a retry resume after the last completed step."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from regsift import files


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks a run in a folder of step completion markers and metadata shared by all attempts."""

    spark: SparkSession
    folder: str

    def is_done(self, step: str) -> bool:
        """Return whether any attempt has completed the step."""
        return files.exists(self.spark, f"{self.folder}/{step}.done")

    def mark_done(self, step: str) -> None:
        """Write the step's completion marker. Call only after all of the step's writes have succeeded."""
        files.write_text(
            self.spark, f"{self.folder}/{step}.done", datetime.now(UTC).isoformat()
        )

    def noted(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the stored value, computing it and persisting it as JSON if no attempt has done so yet."""
        path = f"{self.folder}/{name}.json"
        text = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        if not text:
            text = json.dumps(compute_value(), indent=2)
            files.write_text(self.spark, path, text)
        return json.loads(text)

    def require_unchanged(self, name: str, value: Any) -> None:
        """Persist a value, or raise ValueError if an earlier attempt stored a different one."""
        if self.noted(name, lambda: value) != json.loads(json.dumps(value)):
            raise ValueError(
                f"the run in {self.folder} was started with other {name}; use those, or a new run id"
            )
