"""All-or-nothing loading of each sender's daily delivery."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.functions.dates import to_utc_date
from regsift.functions.numbers import total
from regsift.operators.cleansing import cleanse
from regsift.operators.dedup import deduplicate_within
from regsift.operators.deliveries import (
    DELIVERY_COLUMNS,
    DELIVERY_SCHEMA,
    evaluate_deliveries,
)
from regsift.operators.skew import lookup_join
from regsift.operators.validation import accepted, rejected, validate
from regsift.rules import Rules
from regsift.schema import (
    BUSINESS_SCHEMA,
    QUARANTINE_SCHEMA,
    SOURCE_COLUMNS,
    UPDATE_SCHEMA,
)
from regsift.sinks.folder_table import FolderTable
from regsift.sinks.reports import (
    RECORD_COUNT_METRICS,
    log_record_counts,
    append_run_rows,
)
from regsift.workspace import materialize

log = logging.getLogger(__name__)


def _with_delivery_key(df: DataFrame) -> DataFrame:
    """Add a ``delivery`` struct as a null-safe join key, so that null senders match."""
    return df.withColumn("delivery", F.struct(*DELIVERY_COLUMNS))


class DeliveryQualityGate:
    """Evaluates deliveries before loading them, then routes each one according to its verdict.

    A published delivery is deduplicated; valid records go to ``target`` and invalid ones to ``quarantine``.
    A held delivery goes to ``held`` as received. Each table gets a delivery in a single, idempotent write,
    so a run can be retried after any failure, or rerun with a higher threshold to release held deliveries.
    Because a delivery is written only once, submit a day's updates only after that day has ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_rejected_percent: float,
        rules: Rules = Rules(),
    ) -> None:
        self.max_rejected_percent = max_rejected_percent
        self.rules = rules
        self.verdicts_path = f"{output}/verdicts"
        self.target = FolderTable(
            spark, f"{output}/target", f"{DELIVERY_SCHEMA}, {BUSINESS_SCHEMA}"
        )
        self.quarantine = FolderTable(
            spark, f"{output}/quarantine", f"{DELIVERY_SCHEMA}, {QUARANTINE_SCHEMA}"
        )
        self.held = FolderTable(
            spark, f"{output}/held", f"{UPDATE_SCHEMA}, received_day date"
        )

    def run(self, updates_df: DataFrame) -> DataFrame:
        """Load raw updates and return each delivery's counts, verdict and ``stored_rows`` in the target."""
        received_df = updates_df.withColumn(
            "received_day", to_utc_date("received_at")
        ).distinct()
        cleaned_df = cleanse(
            received_df.select(*SOURCE_COLUMNS, *DELIVERY_COLUMNS), self.rules.cleansing
        )
        survivors_df = deduplicate_within(
            cleaned_df, DELIVERY_COLUMNS, self.rules.dedup
        )
        survivors_df = materialize(
            validate(survivors_df, self.rules.validation), "delivered-survivors"
        )
        verdicts_df = evaluate_deliveries(survivors_df, self.max_rejected_percent)
        verdicts_df = append_run_rows(
            verdicts_df, self.verdicts_path, datetime.now(UTC)
        )
        log_record_counts(
            verdicts_df.agg(
                *[total(F.col(name)).alias(name) for name in RECORD_COUNT_METRICS]
            ).first()
        )

        published_df = verdicts_df.filter("verdict = 'published'")
        self._add(self.held, received_df, verdicts_df.filter("verdict = 'held'"))
        self._add(
            self.quarantine,
            rejected(survivors_df, *DELIVERY_COLUMNS, rules=self.rules.validation),
            published_df,
        )
        self._add(self.target, accepted(survivors_df, *DELIVERY_COLUMNS), published_df)

        target_counts_df = (
            _with_delivery_key(self.target.read())
            .groupBy("delivery")
            .agg(F.count("*").alias("stored_rows"))
        )
        report_df = (
            _with_delivery_key(verdicts_df)
            .join(target_counts_df, "delivery", "left")
            .drop("delivery")
            .fillna(0, ["stored_rows"])
        )
        is_mismatch = F.expr(
            "stored_rows != if(verdict = 'published', valid_records, 0)"
        )
        loaded_count, mismatch_count = report_df.agg(
            total(F.col("stored_rows")), F.count_if(is_mismatch)
        ).first()
        log.info(
            "after loading: %d records of these deliveries in the target", loaded_count
        )
        if mismatch_count:
            log.warning(
                "%d deliveries are judged otherwise than when they were published, and stay as loaded",
                mismatch_count,
            )
        return report_df

    @staticmethod
    def _add(table: FolderTable, df: DataFrame, deliveries_df: DataFrame) -> None:
        """Append the rows of the given deliveries, skipping deliveries already in the table."""
        new_keys_df = _with_delivery_key(deliveries_df).select("delivery")
        if table.live_folders():
            new_keys_df = new_keys_df.join(
                _with_delivery_key(table.read()).select("delivery").distinct(),
                "delivery",
                "left_anti",
            )
        table.append(
            lookup_join(
                _with_delivery_key(df), new_keys_df, ["delivery"], "left_semi"
            ).drop("delivery"),
            uuid.uuid4().hex,
        )
