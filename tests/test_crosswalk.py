import pytest
from regsift.queries.migration import build_id_crosswalk
from regsift.schema import REGISTER_SCHEMA
from regsift.workspace import materialize
from tests.support import make_df, write_tables

NUM_RECORDS = 30_000


@pytest.fixture
def register(spark):
    return make_df(
        spark,
        [{"entity_id": 3, "entity_name": "Old", "registration_number": "0"}],
        REGISTER_SCHEMA,
    )


def make_numbered_records(spark, id_expr="id", number_expr="id"):
    columns = (
        f"string({id_expr}) AS entity_id",
        f"string({number_expr}) AS registration_number",
        "'Mill' AS entity_name",
    )
    return materialize(
        spark.range(0, NUM_RECORDS, numPartitions=8).selectExpr(*columns), "records"
    )


def test_empty_tables_produce_empty_crosswalk(spark, tmp_path):
    assert build_id_crosswalk(spark, write_tables(tmp_path)).isEmpty()
