"""Schemas and column lists for each stage of the migration from the legacy system to the register."""

from collections.abc import Iterable

# Maps source columns, in file order, to their CSV export header names.
SOURCE_HEADERS = {
    "entity_id": "EntityID",
    "entity_name": "EntityName",
    "entity_type": "EntityType",
    "registration_number": "RegistrationNumber",
    "incorporation_date": "IncorporationDate",
    "country": "Country",
    "country_code": "CountryCode",
    "state": "State",
    "state_code": "StateCode",
    "status": "Status",
    "industry": "Industry",
    "contact_email": "ContactEmail",
    "last_update": "LastUpdate",
}

# Maximum lengths of the register's string columns, in code points.
LENGTH_LIMITS = {
    "entity_name": 150,
    "entity_type": 30,
    "registration_number": 50,
    "country_code": 3,
    "state_code": 50,
    "status": 30,
    "industry": 100,
    "contact_email": 100,
}

SOURCE_COLUMNS = tuple(SOURCE_HEADERS)
DATE_COLUMNS = ("incorporation_date", "last_update")
BUSINESS_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in ("entity_id", "country", "state")
)
QUARANTINE_COLUMNS = ("entity_id", *BUSINESS_COLUMNS, "rejection_reasons")
REGISTER_COLUMNS = ("entity_id", *BUSINESS_COLUMNS, "created_at")

# Columns that identify a record in human-readable output.
LABEL_COLUMNS = ("entity_id", "entity_name", "registration_number")

# Columns whose completeness is tracked in reports.
MONITORED_COLUMNS = (
    "entity_name",
    "incorporation_date",
    "country_code",
    "state_code",
    "status",
    "industry",
    "contact_email",
)


def text_schema(columns: Iterable[str]) -> str:
    """Return an all-string DDL schema for raw input columns."""
    return ", ".join(f"{name} string" for name in columns)


def typed_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema for cleaned columns: ``date`` for ``DATE_COLUMNS`` and ``string`` otherwise."""
    return ", ".join(
        f"{name} {'date' if name in DATE_COLUMNS else 'string'}" for name in columns
    )


SOURCE_SCHEMA = text_schema(SOURCE_COLUMNS)
CLEAN_SCHEMA = typed_schema(SOURCE_COLUMNS)
BUSINESS_SCHEMA = typed_schema(BUSINESS_COLUMNS)
QUARANTINE_SCHEMA = typed_schema(QUARANTINE_COLUMNS)
REGISTER_SCHEMA = f"entity_id bigint, {BUSINESS_SCHEMA}, created_at timestamp"
UPDATE_SCHEMA = f"update_id bigint, source_system string, changed_at timestamp, received_at timestamp, {SOURCE_SCHEMA}"
CROSSWALK_SCHEMA = (
    "source_id string, key_kind string, key_value string, outcome string, "
    "existing_id bigint, new_id bigint, ambiguous boolean"
)
