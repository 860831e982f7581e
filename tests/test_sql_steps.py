import pytest

from regsift.plans.sql_steps import run_folder, run_step
from tests.support import collect_column, make_df

STEP_SQL = """
-- default smallest = 2
SELECT id FROM IDENTIFIER(:relation) WHERE name = :name AND id >= :smallest ORDER BY id
"""


@pytest.fixture
def relations(spark):
    return {
        "names": make_df(
            spark, [(1, "O'Neil"), (2, "O'Neil"), (3, "Other")], "id int, name string"
        )
    }


def test_parameters_use_caller_values_or_defaults(spark, relations):
    params = {"relation": "names", "name": "O'Neil"}
    assert collect_column(run_step(spark, STEP_SQL, relations, params), "id") == [2]
    assert collect_column(
        run_step(spark, STEP_SQL, relations, params | {"smallest": 0}), "id"
    ) == [1, 2]
    assert run_step(
        spark, STEP_SQL, relations, params | {"name": "' OR '1' = '1"}
    ).isEmpty()


def test_missing_parameter_is_named_in_error_and_leaves_no_temp_view(spark, relations):
    with pytest.raises(ValueError, match="parameter name has neither"):
        run_step(spark, STEP_SQL, relations, {"relation": "names"})
    assert not spark.catalog.tableExists("names")


def test_steps_run_in_filename_order_and_can_read_earlier_results(
    spark, relations, tmp_path
):
    (tmp_path / "20_total.sql").write_text("SELECT sum(id) AS total FROM large_ids;")
    (tmp_path / "10_large-ids.sql").write_text("SELECT * FROM names WHERE id > :above")
    assert collect_column(
        run_folder(spark, str(tmp_path), relations, {"above": 1}), "total"
    ) == [5]


def test_folder_without_steps_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_folder(spark, str(tmp_path), {})
