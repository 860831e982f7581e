"""Cleansing, matching and validation rules and their defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from regsift.functions.dates import date_pattern_to_regex
from regsift.schema import LENGTH_LIMITS, SOURCE_COLUMNS

# Accepted formats for each date column, in the order they are tried.
DATE_PATTERNS = {
    "incorporation_date": (
        "yyyy-MM-dd",
        "M/d/yy",
        "M/d/yyyy",
        "d/M/yy",
        "dd/MM/yyyy",
        "MM-dd-yy",
        "MM-dd-yyyy",
        "d-MMM-yy",
    ),
    "last_update": ("M/d/yy",),
}

# Maps country names and abbreviations to ISO 3166 codes.
COUNTRY_CODES = {
    "Australia": "AU",
    "CA": "CA",
    "Canada": "CA",
    "Germany": "DE",
    "India": "IN",
    "Malaysia": "MY",
    "Singapore": "SG",
    "UK": "GB",
    "United Kingdom": "GB",
    "United States": "US",
    "US": "US",
    "USA": "US",
}

# Maps state and region names to the codes used by the register.
STATE_CODES = {
    "Arizona": "AZ",
    "Bavaria": "BY",
    "British Columbia": "BC",
    "California": "CA",
    "England": "ENG",
    "Florida": "FL",
    "Hamburg": "HH",
    "Hesse": "HE",
    "Illinois": "IL",
    "Karnataka": "KARN",
    "Maharashtra": "MH",
    "Mumbai": "MUM",
    "New Jersey": "NJ",
    "New South Wales": "NSW",
    "New York": "NY",
    "Northern Ireland": "NIR",
    "Ontario": "ON",
    "Quebec": "QBC",
    "Scotland": "SCT",
    "Tamil Nadu": "TN",
    "Texas": "TX",
    "Victoria": "VIC",
    "W.Bengal": "WB",
    "Wales": "WLS",
}

# Known spellings of each status.
STATUSES = {
    "Active": "Active",
    "Actived": "Active",
    "Y": "Active",
    "Inactive": "Inactive",
    "N": "Inactive",
    "Pending": "Pending",
}

# Corrections for known bad values in the industry column. An empty target sets the value to null.
INDUSTRIES = {"NULL": "", "Real": "Real Estate"}

# Regex that a lowercased email address must match in full.
EMAIL_PATTERN = "[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}"

# Allowed values for the register's two categorical columns.
ALLOWED_VALUES = {
    "entity_type": ("Company", "Partnership", "Trust", "Nonprofit"),
    "status": ("Active", "Inactive", "Pending"),
}


def require_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    """Raise ``ValueError`` for an unsupported option, so typos fail at configuration time instead of mid-run."""
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class CleansingRules:
    """Rules for standardizing raw string values.

    ``date_order`` resolves ambiguous dates such as 3/4/15. Two-digit years at or above
    ``year_pivot`` map to the 1900s. Lookups are case-insensitive, and an empty target sets the
    value to null unless ``keep_empty_targets`` is set.
    """

    date_patterns: Mapping[str, Sequence[str]] = field(
        default_factory=DATE_PATTERNS.copy
    )
    date_order: str = "month_first"
    year_pivot: int = 50
    countries: Mapping[str, str] = field(default_factory=COUNTRY_CODES.copy)
    states: Mapping[str, str] = field(default_factory=STATE_CODES.copy)
    statuses: Mapping[str, str] = field(default_factory=STATUSES.copy)
    industries: Mapping[str, str] = field(default_factory=INDUSTRIES.copy)
    email_pattern: str = EMAIL_PATTERN
    keep_empty_targets: bool = False

    def __post_init__(self) -> None:
        require_choice("date_order", self.date_order, ("month_first", "day_first"))
        if set(self.date_patterns) != set(DATE_PATTERNS) or not all(
            self.date_patterns.values()
        ):
            raise ValueError(
                f"date_patterns needs patterns for exactly {' and '.join(DATE_PATTERNS)}"
            )
        for pattern in chain(*self.date_patterns.values()):
            date_pattern_to_regex(pattern)
        if not 0 <= self.year_pivot <= 99:
            raise ValueError("year_pivot must be a two-digit year")


@dataclass(frozen=True)
class MatchRules:
    """Fuzzy matching rules: two records match when their weighted similarity is at least ``threshold``."""

    name_weight: float = 0.4
    number_weight: float = 0.6
    threshold: float = 0.85

    def __post_init__(self) -> None:
        if (
            min(self.name_weight, self.number_weight) <= 0
            or abs(self.name_weight + self.number_weight - 1) > 1e-9
        ):
            raise ValueError(
                "name_weight and number_weight must be positive and add up to 1"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


@dataclass(frozen=True)
class DedupRules:
    """Rules for identifying duplicates (``strategy``) and selecting the surviving record (``keep``)."""

    strategy: str = "composite"
    keep: str = "most_complete"
    match: MatchRules = MatchRules()

    def __post_init__(self) -> None:
        strategies = (
            "composite",
            "exact_match",
            "number_and_name",
            "fuzzy_match",
            "surviving_ids",
        )
        require_choice("strategy", self.strategy, strategies)
        require_choice("keep", self.keep, ("most_complete", "first", "last", "latest"))

    @property
    def drops_whole_groups(self) -> bool:
        """Whether the strategy can drop every record in a duplicate group."""
        return self.strategy == "surviving_ids"


@dataclass(frozen=True)
class ValidationRules:
    """Constraints a record must satisfy to be loaded.

    Length violations in ``advisory_lengths`` columns are flagged but do not cause rejection.
    """

    required: Sequence[str] = ("entity_name", "entity_type")
    allowed_values: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_VALUES.copy
    )
    max_lengths: Mapping[str, int] = field(default_factory=LENGTH_LIMITS.copy)
    advisory_lengths: Sequence[str] = ()
    check_date_logic: bool = False
    check_country_state: bool = False

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.required,
            *self.allowed_values,
            *self.max_lengths,
            *self.advisory_lengths,
        }
        if unknown_columns := sorted(referenced_columns - set(SOURCE_COLUMNS)):
            raise ValueError(
                f"validation rules name the unknown columns {', '.join(unknown_columns)}"
            )

    @property
    def enforced_lengths(self) -> dict[str, int]:
        """The length limits that cause rejection when exceeded."""
        return {
            name: limit
            for name, limit in self.max_lengths.items()
            if name not in self.advisory_lengths
        }


@dataclass(frozen=True)
class Rules:
    """Rules for the cleansing, deduplication and validation stages."""

    cleansing: CleansingRules = CleansingRules()
    dedup: DedupRules = DedupRules()
    validation: ValidationRules = ValidationRules()

    def compatible_with_earlier_loads(self) -> "Rules":
        """Return a copy relaxed to match legacy register loads, so results can be compared.

        Empty lookup targets produce empty strings, surviving records are selected by source ID, and
        only the ``entity_name`` length limit is enforced.
        """
        advisory_columns = [
            name for name in self.validation.max_lengths if name != "entity_name"
        ]
        return Rules(
            replace(self.cleansing, keep_empty_targets=True),
            replace(self.dedup, strategy="surviving_ids"),
            replace(self.validation, advisory_lengths=advisory_columns),
        )
