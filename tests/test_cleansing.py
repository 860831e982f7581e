from datetime import date

import pytest

from regsift.operators.changes import change_log
from regsift.operators.cleansing import (
    cleanse,
    standardize_codes_with_fallback,
    parse_dates_by_country,
    to_typed_target,
    trim_columns,
    with_raw_copies,
)
from regsift.rules import CleansingRules
from tests.support import (
    BLANK_RECORD,
    make_cleansed_df,
    collect_column,
    make_raw_df,
    record,
)

# Synthetic raw values mapped to their expected cleansed values, per column.
CLEANSING_CASES = {
    "entity_name": {
        "  Two  Words ": "Two  Words",
        "   ": None,
        "": None,
        "Tab\t": "Tab\t",
        "\xa0": "\xa0",
    },
    "status": {
        "Actived": "Active",
        "y": "Active",
        " N": "Inactive",
        "pendıng": "Pending",
        "Closed": "Closed",
    },
    "industry": {"real": "Real Estate", "Null": None, "Really": "Really"},
    "contact_email": {
        " First.Last+Tag@Mail.Example.TEST ": "first.last+tag@mail.example.test",
        "nobody@host": None,
        "host.test": None,
        "a@b.test; c@d.test": None,
        "a@b.test\n": None,
        "é@b.test": None,
    },
}


@pytest.mark.parametrize("name", CLEANSING_CASES)
def test_values_are_standardized(spark, name):
    df = make_cleansed_df(
        spark, *[record(**{name: text}) for text in CLEANSING_CASES[name]]
    )
    assert collect_column(df, name) == list(CLEANSING_CASES[name].values())


def test_location_lookup_overrides_code_only_for_known_names(spark):
    df = make_cleansed_df(
        spark,
        record(
            country=" united kingdom",
            country_code="FR",
            state="w.bengal",
            state_code=None,
        ),
        record(
            country="Atlantis", country_code=" my-15", state="Québec", state_code=" "
        ),
    )
    assert df.select("country_code", "state_code").collect() == [
        ("GB", "WB"),
        ("my-15", None),
    ]


def test_all_null_record_is_unchanged(spark):
    assert make_cleansed_df(spark, BLANK_RECORD).first().asDict() == BLANK_RECORD


def test_custom_lookups_handle_empty_maps_quotes_and_conflicting_keys(spark):
    rules = CleansingRules(
        countries={"Côte d'Ivoire": "CI", "CÔTE D'IVOIRE": "ZZ"}, statuses={}
    )
    cleansed_row = cleanse(
        make_raw_df(spark, record(country="côte d'ivoire", status="Y")), rules
    ).first()
    assert (cleansed_row.country_code, cleansed_row.status) == ("CI", "Y")


def test_only_exact_tokens_in_selected_columns_become_null(spark):
    df = make_raw_df(
        spark,
        *[record(industry=text, status=text) for text in (" NULL ", "null", "N/A")]
    )
    trimmed_df = trim_columns(df, ["industry"], tokens=["NULL"])
    assert collect_column(trimmed_df, "industry") == [None, "null", "N/A"]
    assert collect_column(trimmed_df, "status") == [" NULL ", "null", "N/A"]


def test_country_code_takes_precedence_over_name(spark):
    countries = [("uk", "Canada"), (" ", "Japan"), (None, "usa"), (None, None)]
    df = make_raw_df(
        spark, *[record(country_code=code, country=name) for code, name in countries]
    )
    assert collect_column(standardize_codes_with_fallback(df), "country_code") == [
        "GB",
        "JAPAN",
        "US",
        None,
    ]


def test_infers_date_order_per_country_from_unambiguous_dates(spark):
    dates_by_country = {
        "DE": ["25/6/18"],
        "US": ["25/6/18", "6/25/18"],
        "SG": ["31/2/18"],
        None: ["13/1/18"],
    }
    rows = [
        record(country=None, country_code=code, incorporation_date=text)
        for code, date_strings in dates_by_country.items()
        for text in (*date_strings, "3/4/15")
    ]
    parsed_df = parse_dates_by_country(make_raw_df(spark, *rows)).filter(
        "raw_incorporation_date = '3/4/15'"
    )
    day_first = date(2015, 4, 3)
    month_first = date(2015, 3, 4)
    expected = {"DE": day_first, "US": month_first, "SG": month_first, None: day_first}
    assert (
        dict(parsed_df.select("country_code", "incorporation_date").collect())
        == expected
    )


def test_id_cast_accepts_only_digits_within_int64_range(spark):
    ids = {
        "0017": 17,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "17.0": None,
        "-17": None,
    }
    typed_df = to_typed_target(
        make_cleansed_df(spark, *[record(entity_id=text) for text in ids])
    )
    assert collect_column(typed_df, "entity_id") == list(ids.values())
    assert collect_column(typed_df, "unreadable_id") == [
        None if parsed_id else text for text, parsed_id in ids.items()
    ]


def test_change_log_classifies_each_change(spark):
    dirty_record = record(entity_name="Mill ", country_code=" ", contact_email="nobody")
    changes_df = change_log(cleanse(with_raw_copies(make_raw_df(spark, dirty_record))))
    assert dict(changes_df.select("column_name", "change_kind").collect()) == {
        "entity_name": "trimmed",
        "country_code": "filled",
        "contact_email": "nulled",
        "last_update": "rewritten",
    }
