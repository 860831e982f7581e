"""Small test tables with a high proportion of edge-case values. All data is synthetic and deliberately corrupted."""

import random
from datetime import UTC, date, datetime, timedelta

from regsift.schema import BUSINESS_COLUMNS
from tests.support import BLANK_RECORD, VALID_RECORD, HEADER

MISSING_VALUES = [None, "", "   "]
NAMES = [
    "Harbour Mills Ltd",
    "HARBOUR MILLS LTD",
    "Harbor Mills Ltd",
    "Harbour Mill Ltd.",
    ' O\'Neil, "Sons" \\ Co ',
    "Weiße Werke GmbH",
    "WEISSE WERKE GMBH",
    "Café Nord und Partner",
    "Cafe\u0301 Nord und Partner",
    "\U00020bb7" * 150,
    "Ａ Holdings",
    "Long " * 40,
    "AB1234567890",
    "NULL",
]
REGISTRATION_NUMBERS = [
    "AB1234567890",
    "ab1234567890",
    "AB1234567891",
    "AB-1234567890",
    "CD55",
    "CD56",
    "N/A",
    "000",
    "7" * 51,
]
EDGE_CASE_VALUES = {
    "entity_id": [
        "9",
        "10",
        "0010",
        " 10 ",
        "17.0",
        "-3",
        "TMP-4",
        "5\t",
        "9223372036854775807",
        "9" * 19,
    ],
    "entity_name": NAMES,
    "entity_type": ["Trust", " Nonprofit ", "company", "Company ", "T" * 31],
    "registration_number": REGISTRATION_NUMBERS,
    "incorporation_date": [
        "3/4/15",
        "25/6/18",
        "6/25/18",
        "03/04/2015",
        "2/30/19",
        "2-nOV-50",
        "0001-01-01",
        "1/1/49",
    ],
    "country": ["usa", " UK", "Germany", "Atlantis", "India\t"],
    "country_code": ["uk", "DE", "MY-15"],
    "state": ["w.bengal", "Québec", "TEXAS "],
    "state_code": ["tx", "Wales", "S" * 51],
    "status": ["y", "N", "actived", " PENDING", "Closed"],
    "industry": ["NULL", "null", "real", "Energy", "I" * 101],
    "contact_email": [
        " Desk@Harbour.TEST ",
        "a@b",
        "a@b.test\t",
        "ü@b.test",
        "e" * 100 + "@b.test",
    ],
    "last_update": ["1/1/24", "12/31/23", " 2/29/24 ", "2/29/23", "2024-01-01"],
}
START = datetime(2025, 1, 1, tzinfo=UTC)


def _random_record(rng):
    record = {
        column: (
            rng.choice(EDGE_CASE_VALUES[column] + MISSING_VALUES)
            if rng.random() < 0.3
            else valid_value
        )
        for column, valid_value in VALID_RECORD.items()
    }
    record["entity_id"] = rng.choice([record["entity_id"], str(rng.randrange(60))])
    record["entity_name"] = rng.choice(NAMES + MISSING_VALUES)
    record["registration_number"] = rng.choice(
        [rng.choice(REGISTRATION_NUMBERS), None, f"EF{rng.randrange(40) ** 7:012d}"]
    )
    return record


def _random_export_lines(rng):
    def make_line():
        fields = [
            '"' + value.replace('"', '""') + '"' if value else ""
            for value in _random_record(rng).values()
        ]
        line = ",".join(fields)
        return rng.choice(
            [line] * 6
            + [line[: rng.randrange(len(line))], line + ",surplus", "", "  ", HEADER]
        )

    exports = {
        "plain.csv": [HEADER, *[make_line() for _ in range(60)]],
        "a b+c%20=ü.csv": ["\ufeff" + HEADER, *[make_line() for _ in range(20)]],
        "_late_header.csv": ["", " ", HEADER + ",Notes", make_line(), make_line()],
        "semicolons.csv": [HEADER.replace(",", ";"), "1;Harbour Mills Ltd;Company"],
        "swapped.csv": [",".join(reversed(HEADER.split(","))), make_line()],
        "007": [HEADER],
        "blank.csv": ["", "  "],
    }
    return [
        (name, line_no, text)
        for name, lines in exports.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _random_updates(rng):
    updates = []
    for update_id in range(200):
        received_at = START + timedelta(hours=12 * rng.randrange(30))
        changed_at = rng.choice(
            [
                None,
                *[
                    received_at - timedelta(hours=hours)
                    for hours in (-1, 0, 24, 25, 500)
                ],
            ]
        )
        metadata = {
            "source_system": rng.choice([None, "", "crm", "web"]),
            "changed_at": changed_at,
        }
        payload = (
            rng.choice(updates)
            if updates and rng.random() < 0.1
            else metadata | _random_record(rng)
        )
        updates.append(payload | {"update_id": update_id, "received_at": received_at})
    return updates + rng.choices(updates, k=30)


def _random_register(rng):
    rows = []
    for entity_id in rng.sample(range(-5, 1000), 80):
        row = VALID_RECORD | {
            "entity_name": rng.choice(["", *NAMES[:11]]),
            "registration_number": rng.choice(
                [None, None, "", *REGISTRATION_NUMBERS[:-1]]
            ),
            "incorporation_date": date(2010, 5, 12),
            "industry": rng.choice([None, "", "Farming", "Farming"]),
            "last_update": rng.choice(
                [None, date(2020, 1, 1), date(2022, 6, 15), date(2030, 1, 1)]
            ),
        }
        created_at = rng.choice([None, START - timedelta(microseconds=1), START])
        rows.append(
            rng.choice([row, row, *rows[-1:]])
            | {"entity_id": entity_id, "created_at": created_at}
        )
    return rows


def make_edge_case_tables(seed=7):
    """Return generated edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(300)]
    ids = [row["entity_id"] for row in records if row["entity_id"]] + ["unknown"]
    fields = [*BUSINESS_COLUMNS, "country"]
    fields_to_fix = rng.choices(fields, k=300)
    return {
        "legacy_entities": records + rng.choices(records, k=40) + [BLANK_RECORD] * 3,
        "export_lines": _random_export_lines(rng),
        "entity_updates": _random_updates(rng),
        "loaded_entities": _random_register(rng),
        "name_mappings": [
            *[tuple(rng.choices(NAMES + MISSING_VALUES, k=2)) for _ in range(20)],
            *[(f"name {i}", f" Name {i + 1}") for i in range(9)],
            *[
                ("into a", "a"),
                ("a", "B"),
                ("b", "A"),
                ("to case", "case"),
                ("case", "Case"),
            ],
        ],
        "value_mappings": [
            ("country", " usa", "US"),
            ("country", "USA", "AMERICA "),
            ("country", "Germany", None),
            ("country", "uk", "GB"),
            ("status", "Closed", " "),
            ("status", "closed", "Inactive"),
            ("status", "", "Active"),
            ("industry", "real", "Real Estate"),
            ("Industry", "Energy", "Power"),
        ],
        "steward_fixes": [
            (
                fix_id,
                rng.choice(ids),
                field,
                rng.choice(
                    [VALID_RECORD[field], *EDGE_CASE_VALUES[field], *MISSING_VALUES]
                ),
                START,
            )
            for fix_id, field in enumerate(fields_to_fix)
        ],
        "reviewed_pairs": [
            (pair_id, *rng.choices(ids, k=2), rng.choice([True, False, None]))
            for pair_id in range(100)
        ],
        "quality_rules": [
            (9, "strict", "entity_name", "required", None, None),
            (2, "strict", "entity_name", "required", None, None),
            (3, "strict", "status", "allowed", ["Active", None], None),
            (4, "strict", "last_update", "allowed", ["2022-06-15"], None),
            (5, "it's odd", "state", "allowed", [], None),
            (6, "it's odd", "entity_name", "max_length", None, 17),
            (7, "unusable", "colour", "required", None, None),
            (8, "unusable", "status", "max_length", ["Active"], None),
            (1, "unusable", "status", "pattern", None, 3),
        ],
    }
