"""Record validation against the register's rules, with rejection reasons."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.numbers import count_true
from regsift.functions.text import is_filled, join_labels
from regsift.rules import ValidationRules
from regsift.schema import BUSINESS_COLUMNS, LENGTH_LIMITS


@dataclass(frozen=True)
class ValidationCheck:
    """The flag column, rejection reason and counter name for one validation rule."""

    flag: str
    reason: str
    counter: str

    @property
    def failed(self) -> Column:
        """True where the flag is false. A null flag means that there was no value to check."""
        return F.expr(f"`{self.flag}` IS FALSE")


# Built-in checks, with the rejection reasons that data stewards see in the quarantine and the report.
REQUIRED_FIELDS_CHECK = ValidationCheck(
    "valid_required_fields", "Missing required fields", "missing_required_count"
)
ENTITY_TYPE_CHECK = ValidationCheck(
    "valid_entity_type", "Invalid entity type", "invalid_entity_type_count"
)
STATUS_CHECK = ValidationCheck(
    "valid_status", "Invalid status value", "invalid_status_count"
)
FIELD_LENGTHS_CHECK = ValidationCheck(
    "valid_field_lengths", "Field length exceeded", "field_length_exceeded_count"
)
DATE_LOGIC_CHECK = ValidationCheck(
    "valid_date_logic", "Date logic error", "date_logic_error_count"
)
COUNTRY_STATE_CHECK = ValidationCheck(
    "valid_country_state", "Country-State inconsistency", "country_state_error_count"
)


def _get_allowed_values_check(column: str) -> ValidationCheck:
    default_check = ValidationCheck(
        f"valid_{column}",
        f"Invalid {column.replace('_', ' ')} value",
        f"invalid_{column}_count",
    )
    return {"entity_type": ENTITY_TYPE_CHECK, "status": STATUS_CHECK}.get(
        column, default_check
    )


def get_enabled_checks(
    rules: ValidationRules = ValidationRules(),
) -> list[ValidationCheck]:
    """Return the checks enabled by ``rules``, in the order that rejection reasons are listed."""
    optional_checks = {
        DATE_LOGIC_CHECK: rules.check_date_logic,
        COUNTRY_STATE_CHECK: rules.check_country_state,
    }
    value_checks = map(_get_allowed_values_check, rules.allowed_values)
    return [
        REQUIRED_FIELDS_CHECK,
        *value_checks,
        FIELD_LENGTHS_CHECK,
        *[check for check, enabled in optional_checks.items() if enabled],
    ]


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def within_length_limits(limits: Mapping[str, int] = LENGTH_LIMITS) -> Column:
    """Return a non-null condition that is true unless a value exceeds its length limit."""
    predicate = " AND ".join(
        ["true", *[f"length(`{name}`) <= {limit:d}" for name, limit in limits.items()]]
    )
    return F.expr(f"coalesce({predicate}, true)")


def _build_flag_columns(rules: ValidationRules) -> dict[str, Column]:
    flags = {
        REQUIRED_FIELDS_CHECK.flag: _all(
            is_filled(F.trim(name)) for name in rules.required
        )
    }
    for name, values in rules.allowed_values.items():
        is_allowed = F.col(name).isin(*values)
        flags[_get_allowed_values_check(name).flag] = (
            is_allowed if name in rules.required else F.isnull(name) | is_allowed
        )
    flags[FIELD_LENGTHS_CHECK.flag] = within_length_limits(rules.max_lengths) & F.when(
        F.isnotnull("entity_name"), True
    )
    if rules.check_date_logic:
        flags[DATE_LOGIC_CHECK.flag] = F.coalesce(
            F.col("incorporation_date") <= F.col("last_update"), F.lit(True)
        )
    if rules.check_country_state:
        flags[COUNTRY_STATE_CHECK.flag] = F.isnull("state_code") | F.isnotnull(
            "country_code"
        )
    return flags


def _is_valid(rules: ValidationRules) -> Column:
    enforced_checks = [
        check
        for check in get_enabled_checks(rules)
        if not (check == FIELD_LENGTHS_CHECK and rules.advisory_lengths)
    ]
    passed = F.expr(
        " AND ".join(f"`{check.flag}` IS NOT FALSE" for check in enforced_checks)
    )
    return (
        passed & within_length_limits(rules.enforced_lengths)
        if rules.advisory_lengths
        else passed
    )


def validate(df: DataFrame, rules: ValidationRules = ValidationRules()) -> DataFrame:
    """Add a flag column for each check and a non-null ``is_valid`` column.

    A flag is null if the required value it checks is missing, so a missing value yields only one rejection reason.
    """
    return df.withColumns(_build_flag_columns(rules)).withColumn(
        "is_valid", _is_valid(rules)
    )


def rejection_reasons(rules: ValidationRules = ValidationRules()) -> Column:
    """Return a validated record's rejection reasons joined by '; ', or null if it is valid."""
    reasons = join_labels(
        "; ", {check.reason: check.failed for check in get_enabled_checks(rules)}
    )
    return F.when(~F.col("is_valid"), reasons).alias("rejection_reasons")


def accepted(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid records with ``extra_cols`` and the register's business columns."""
    return validated_df.filter("is_valid").selectExpr(*extra_cols, *BUSINESS_COLUMNS)


def rejected(
    validated_df: DataFrame,
    *extra_cols: str,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Return the invalid records with their source ID and rejection reasons, ready for quarantine."""
    return validated_df.filter("NOT is_valid").select(
        *extra_cols, "entity_id", *BUSINESS_COLUMNS, rejection_reasons(rules)
    )


def build_failure_counters(rules: ValidationRules = ValidationRules()) -> list[Column]:
    """Build one aggregate expression per check that counts the records failing it."""
    return [
        F.count_if(check.failed).alias(check.counter)
        for check in get_enabled_checks(rules)
    ]


def compute_validation_stats(
    validated_df: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return one row with the total, valid and invalid record counts and the failure count per check."""
    return validated_df.agg(
        F.count("*").alias("total_records"),
        F.count_if("is_valid").alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
        *build_failure_counters(rules),
    )


def count_rejection_reasons(
    validated_df: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Rank rejection reasons by record count, and count how often each is a record's only reason."""
    has_single_failure = (
        count_true(check.failed for check in get_enabled_checks(rules)) == 1
    )
    # Structs sort by their first field, so negating the count puts the most frequent reason first.
    reasons = [
        F.struct(
            (-F.count_if(check.failed)).alias("negated_count"),
            F.lit(check.reason).alias("reason"),
            F.count_if(check.failed & has_single_failure).alias("only_reason_count"),
        )
        for check in get_enabled_checks(rules)
    ]
    return (
        validated_df.filter("NOT is_valid")
        .select(F.posexplode(F.sort_array(F.array(*reasons))))
        .selectExpr(
            "col.reason",
            "-col.negated_count AS record_count",
            "col.only_reason_count",
            "pos + 1 AS position",
        )
        .filter("record_count > 0")
    )
