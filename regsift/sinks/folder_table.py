"""Parquet tables with atomic, idempotent writes."""

import json
import re
import uuid
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regsift import files

FOLD_AFTER = 16

_VERSION_DIGITS = 8
_MANIFEST = "_manifest.json"


def validate_tag(tag: str) -> None:
    """Raise ``ValueError`` if the tag is not safe to use in a path."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", tag) or not tag.strip("."):
        raise ValueError(
            f"{tag!r} becomes part of a folder name; use letters, digits, '.', '_' and '-' only"
        )


@dataclass(frozen=True)
class FolderTable:
    """A table that stores each write in a versioned subfolder, such as ``00000003-append-run42``.

    A write is committed once Spark adds its ``_SUCCESS`` marker. The table consists of the last full
    write plus subsequent appends, so failed writes have no effect and data is never overwritten. Each
    write has a tag as its idempotency key: reusing a committed tag is a no-op, which makes retries safe.
    Concurrent writers are not supported.

    A manifest tracks the subfolders, so each write takes a small, constant number of file operations.
    If the manifest is missing or corrupt, the table falls back to listing the subfolders.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    compression: str | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not change the result."""
        return self.spark.read.schema(self.schema).parquet(*self.live_folders())

    def read_write(self, tag: str, schema: str | None = None) -> DataFrame:
        """Read the rows written under ``tag``. ``schema`` may include columns outside the table schema."""
        return self.spark.read.schema(schema or self.schema).parquet(
            *self._finished(tag)
        )

    def append(self, df: DataFrame, tag: str) -> bool:
        """Append rows. Return False without evaluating ``df`` if the tag is already committed."""
        return self._write(df, "append", tag)

    def append_folding(self, df: DataFrame, tag: str) -> bool:
        """Append rows with tiered compaction, for tables that get many small writes and are only read in full.

        Every 16th write compacts the previous 15, every 256th also merges the 15 compacted folders before those,
        and so on. Both the live subfolder count and the rewrites per row grow logarithmically with the write count.
        """
        write_count = len(self.history()) + 1
        num_to_compact = 0
        while write_count % FOLD_AFTER == 0:
            write_count = write_count // FOLD_AFTER
            num_to_compact = num_to_compact + FOLD_AFTER - 1
        if not num_to_compact:
            return self.append(df, tag)
        existing_df = self.spark.read.schema(self.schema).parquet(
            *self.live_folders()[:num_to_compact]
        )
        return self._write(existing_df.unionByName(df), f"fold{num_to_compact}", tag)

    def replace(self, df: DataFrame, tag: str) -> bool:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(df, "full", tag)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._finished(tag))

    def tags(self) -> set[str]:
        """Return the tags of all committed writes."""
        return {name.split("-", 2)[2] for name in self._writes()[1]}

    def live_folders(self) -> list[str]:
        """Return the current snapshot's subfolders. A retention job may delete the data files in all others."""
        folders = []
        for folder in reversed(self.history()):
            kind = folder.rpartition("/")[2].split("-")[1]
            if kind == "full":
                folders.clear()
            elif kind != "append":
                del folders[-int(kind.removeprefix("fold")) :]
            folders.append(folder)
        return folders[::-1]

    def history(self) -> list[str]:
        """Return the subfolders of all committed writes, latest first."""
        return [f"{self.path}/{name}" for name in self._writes()[1]]

    def _writes(self) -> tuple[str, list[str]]:
        """Return the folder names of the latest attempt and of all committed writes, latest first."""
        with suppress(ValueError, Py4JJavaError):
            if files.exists(self.spark, f"{self.path}/{_MANIFEST}"):
                manifest = json.loads(
                    files.read_text(self.spark, f"{self.path}/{_MANIFEST}")
                )
                return (
                    manifest["attempt"],
                    self._successful([manifest["attempt"]]) + manifest["earlier"],
                )
        pattern = (
            f"{self.path}/{'[0-9]' * _VERSION_DIGITS}-{{append,full,fold[1-9]*}}-*"
        )
        attempts = list(files.iter_names_descending(self.spark, pattern))
        return max(attempts, default="0"), self._successful(attempts)

    def _successful(self, attempts: list[str]) -> list[str]:
        return [
            name
            for name in attempts
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        ]

    def _finished(self, tag: str) -> list[str]:
        validate_tag(tag)
        return [
            f"{self.path}/{name}"
            for name in self._writes()[1]
            if name.split("-", 2)[2] == tag
        ]

    def _write(self, df: DataFrame, kind: str, tag: str) -> bool:
        if self.has(tag):
            return False
        latest_attempt, commits = self._writes()
        attempt = f"{int(latest_attempt[:_VERSION_DIGITS]) + 1:0{_VERSION_DIGITS}d}-{kind}-{tag}"
        files.write_text(
            self.spark,
            f"{self.path}/{_MANIFEST}",
            json.dumps({"attempt": attempt, "earlier": commits}),
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{attempt}", compression=self.compression)
        return True


def overwrite_table(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and read the result back."""
    table = FolderTable(df.sparkSession, path, df.schema, compression)
    table.replace(df, uuid.uuid4().hex)
    return table.read()
