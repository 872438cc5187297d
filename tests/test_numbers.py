"""Test arithmetic, missing-value filling, scaling and downcasting on synthetic data."""

import pytest

from riskframe.functions.numeric import safe_divide, sum_of_squares
from riskframe.operators.columns import fill_missing
from riskframe.operators.narrowing import (
    measure_float_precision_loss,
    narrow,
    plan_types,
)
from riskframe.operators.scaling import min_max_scale
from riskframe.plans.raw_tables import write_downcast_tables
from tests.comparison import assert_same_rows
from tests.made_up import INF, NAN, table


@pytest.mark.parametrize(
    ("infinite", "over_zero"), [(True, [INF, -INF]), (False, [None, None])]
)
def test_safe_divide(spark, infinite, over_zero):
    rows = [(3.0, 0.0), (-3.0, -0.0), (1.0, 4.0), (0.0, 0.0), (INF, INF), (None, 1.0)]
    df = table(spark, rows, "a double, b double")
    assert [row[0] for row in df.select(safe_divide("a", "b", infinite)).collect()] == [
        *over_zero,
        0.25,
        None,
        None,
        None,
    ]


def test_sum_of_squares_alias_uses_input_column_names(spark):
    df = table(
        spark,
        [(3, 4.0), (None, 2.0), (None, NAN), (2**31 - 1, -INF)],
        "x int, y double",
    )
    result_df = df.select(sum_of_squares(["x", "y"]))
    assert result_df.columns == ["x^2+y^2"]
    assert [row[0] for row in result_df.collect()] == [25, 4, 0, INF]


def test_column_fill_values_override_default(spark):
    df = table(
        spark,
        [(None, NAN, None, None), (1, INF, NAN, "")],
        "a int, b double, c double, d string",
    )
    assert_same_rows(
        fill_missing(df, -99, {"b": 0}), [(-99, 0.0, -99.0, None), (1, INF, -99.0, "")]
    )


def test_scaling_handles_extreme_constant_and_empty_columns(spark):
    rows = [(-1.5e308, 2, NAN), (0.0, 2, None), (1.5e308, 2, INF), (INF, None, None)]
    df = table(spark, rows, "a double, b int, c double")
    expected = [
        (0.0, None, None),
        (0.5, None, None),
        (1.0, None, None),
        (None, None, None),
    ]
    assert_same_rows(min_max_scale(df, df.columns), expected)


@pytest.fixture
def ranges(spark):
    rows = [
        (-128, 0, 0, 0.5, 1.0, 1.0, 1.0, "a"),
        (127, 255, 2**63 - 1, 2049.0, None, 1e39, INF, "b"),
    ]
    schema_ddl = "tiny int, small int, big bigint, real double, holed double, vast double, endless double, text string"
    return {"t": table(spark, rows, schema_ddl)}


def test_downcast_tables_have_planned_types(spark, ranges, tmp_path, caplog):
    actions = {
        row.column_name: row.action
        for row in write_downcast_tables(ranges, str(tmp_path)).collect()
    }
    assert [actions[name] for name in ranges["t"].columns] == ["cast"] * 4 + [
        "skip",
        "drop",
        "drop",
        "skip",
    ]
    written_df = spark.read.parquet(str(tmp_path / "t.parquet"))
    assert [dtype for _, dtype in written_df.dtypes] == [
        "tinyint",
        "smallint",
        "bigint",
        "float",
        "double",
        "string",
    ]
    assert_same_rows(
        written_df,
        [(-128, 0, 0, 0.5, 1.0, "a"), (127, 255, 2**63 - 1, 2049.0, None, "b")],
    )
    assert (
        "t.vast: no candidate type holds its minimum 1.0 and maximum 1e+39"
        in caplog.text
    )


def test_candidate_types_can_be_overridden(ranges):
    result = narrow(ranges, {"unsigned": ["int"], "float": ["float", "double"]})
    assert result.unfit == {"t": ["big", "endless"]}
    assert {"tiny": "tinyint", "small": "int", "vast": "double"}.items() <= dict(
        result.tables["t"].dtypes
    ).items()
    with pytest.raises(ValueError, match="uint8"):
        plan_types(ranges, {"unsigned": ["uint8"]})


def test_measures_float_precision_loss(spark):
    values = [
        0.0,
        -0.0,
        -1e-60,
        2.0**24,
        2.0**24 + 1,
        2.0**24 + 1,
        1e39,
        -INF,
        NAN,
        None,
    ]
    loss_df = measure_float_precision_loss(
        {
            "t": table(
                spark, [(value, None) for value in values], "x double, empty double"
            )
        }
    )
    assert_same_rows(
        loss_df, [("t", "x", 6, 2, 3, 2, 1.0), ("t", "empty", 0, 0, 0, 0, None)]
    )
