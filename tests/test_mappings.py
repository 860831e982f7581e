from regsift.operators import skew
from regsift.operators.mappings import (
    map_values,
    get_valid_name_mappings,
    find_nearest_mappings,
    resolve_chains,
    get_valid_value_mappings,
)
from regsift.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, collect_column, make_df, make_raw_df, record


def make_mapping_entries(spark, rows):
    return get_valid_value_mappings(
        make_df(spark, rows, TABLE_SCHEMAS["value_mappings"])
    )


def test_conflicting_mappings_do_not_duplicate_records(spark):
    mappings = [
        ("status", "open", "B"),
        ("status", "OPEN ", "A"),
        ("status", "gone", ""),
        ("status", "A", "Z"),
    ]
    df = make_raw_df(
        spark, *[record(status=status) for status in ("Open", "Gone", " other ")]
    )
    assert collect_column(
        map_values(df, make_mapping_entries(spark, mappings)), "status"
    ) == ["A", None, "other"]


def test_lookup_too_large_to_broadcast_gives_same_result(
    spark, monkeypatch, as_on_a_cluster
):
    tables = make_edge_case_tables()
    df = make_raw_df(spark, *tables["legacy_entities"])
    lookup_df = make_mapping_entries(spark, tables["value_mappings"])
    broadcast_result = to_multiset(map_values(df, lookup_df).select(df.columns))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    assert to_multiset(map_values(df, lookup_df).select(df.columns)) == broadcast_result


def test_resolves_long_chains_and_flags_cycles(spark):
    chain = [(f"c{step}", f"C{step + 1}") for step in range(40)]
    cycle = [(f"r{step}", f"r{(step + 1) % 4}") for step in range(4)]
    renames = [*chain, *cycle, ("tail", "r0"), ("old", "acme"), ("ACME", "Acme")]
    resolved_df = resolve_chains(
        get_valid_name_mappings(make_df(spark, renames, TABLE_SCHEMAS["name_mappings"]))
    )

    expected = {f"C{step}": ("C40", 40 - step, False) for step in range(40)}
    expected |= dict.fromkeys(["R0", "R1", "R2", "R3", "TAIL"], (None, None, True))
    expected |= {"OLD": ("Acme", 2, False), "ACME": ("Acme", 1, False)}
    assert {row[0]: row[1:] for row in resolved_df.collect()} == expected


def test_finds_nearest_mapping_and_breaks_ties_by_smallest_key(spark):
    values_df = make_df(
        spark, [("state", "TEXAZ"), ("status", "X")], "field_name string, value string"
    )
    lookup_df = make_mapping_entries(
        spark,
        [("state", "Texas", "TX"), ("state", "Texan", ""), ("state", "Wales", "WLS")],
    )
    assert to_multiset(find_nearest_mappings(values_df, lookup_df)) == {
        ("state", "TEXAZ", "TEXAN", None, 0.8): 1,
        ("status", "X", None, None, None): 1,
    }
