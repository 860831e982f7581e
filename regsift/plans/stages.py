"""Migration stages as lazy DataFrames, for callers that handle their own I/O."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation

from regsift.operators.cleansing import cleanse, with_raw_copies
from regsift.operators.dedup import deduplicate
from regsift.operators.reporting import (
    COUNTER_COLUMNS,
    observation_to_df,
    compute_run_counters,
    with_counter_columns,
)
from regsift.operators.validation import accepted, rejected, validate
from regsift.rules import Rules
from regsift.schema import SOURCE_HEADERS


def select_source_columns(df: DataFrame) -> DataFrame:
    """Select the 13 source columns by schema name or CSV header name. Raise ValueError if any are missing."""
    input_columns = set(df.columns)
    column_mapping = {
        name: name if name in input_columns else header
        for name, header in SOURCE_HEADERS.items()
    }
    if missing := [
        name
        for name, input_name in column_mapping.items()
        if input_name not in input_columns
    ]:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *[f"{input_name} AS {name}" for name, input_name in column_mapping.items()]
    )


@dataclass(frozen=True)
class Stages:
    """Lazily evaluated cleansing, deduplication and validation stages, applied in that order.

    Validation runs last, so a company whose surviving record is invalid is rejected even if a lower-ranked
    duplicate would have passed. With ``cleansing`` disabled, input values are used as is.
    """

    raw: DataFrame
    rules: Rules = Rules()
    cleansing: bool = True

    @cached_property
    def cleaned(self) -> DataFrame:
        """All records after cleansing."""
        return self._clean(select_source_columns(self.raw))

    @cached_property
    def cleaned_with_raw(self) -> DataFrame:
        """Cleaned records with their raw values in additional columns."""
        return self._clean(with_raw_copies(select_source_columns(self.raw)))

    @cached_property
    def survivors(self) -> DataFrame:
        """Cleaned records after deduplication."""
        return deduplicate(self.cleaned, self.rules.dedup).drop("group_rows")

    @cached_property
    def validated(self) -> DataFrame:
        """Deduplicated records with validation flags."""
        return validate(self.survivors, self.rules.validation)

    @cached_property
    def tallied(self) -> DataFrame:
        """Validated survivors with counter columns aggregated over each duplicate group."""
        survivors_df, _ = self._survivors_and_totals
        return validate(survivors_df.drop("group_rows"), self.rules.validation)

    @property
    def source_tallies(self) -> DataFrame | None:
        """One row of counter totals for all source records, or None if the survivors' counters cover them all."""
        _, observation = self._survivors_and_totals
        return (
            None
            if observation is None
            else observation_to_df(self.raw.sparkSession, observation)
        )

    @property
    def accepted(self) -> DataFrame:
        """Valid survivors in the register's schema."""
        return accepted(self.validated)

    @property
    def rejected(self) -> DataFrame:
        """Invalid survivors with their rejection reasons."""
        return rejected(self.validated, rules=self.rules.validation)

    @property
    def counters(self) -> DataFrame:
        """One row of run counters from which all reports are derived."""
        return compute_run_counters(
            self.tallied, self.rules.validation, self.source_tallies
        )

    @cached_property
    def _survivors_and_totals(self) -> tuple[DataFrame, Observation | None]:
        observation = Observation() if self.rules.dedup.drops_whole_groups else None
        return (
            deduplicate(
                with_counter_columns(self.cleaned_with_raw),
                self.rules.dedup,
                COUNTER_COLUMNS,
                observation,
            ),
            observation,
        )

    def _clean(self, df: DataFrame) -> DataFrame:
        return cleanse(df, self.rules.cleansing) if self.cleansing else df
