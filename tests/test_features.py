"""Test the feature pipeline and its input validation."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from riskframe import schema
from riskframe.plans import bureau
from riskframe.plans.features import FeatureInputs, FeatureMatrix
from riskframe.plans.validation import validate
from riskframe.queries import features, features_sql, inputs
from riskframe.schema import BUREAU, TEST, TRAIN, InputError
from riskframe.sources.csv_files import write_csv
from riskframe.sources.tables import read_tables
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import INF, table


@pytest.fixture
def tables(spark, tiny_dir):
    return read_tables(spark, tiny_dir, schema.RAW_TABLES)


def test_bureau_features_match_hand_computed_values(spark):
    credits_df = table(
        spark,
        [
            (1, 11, "Active", "card", -10, 100.0, 50.0, 5.0),
            (1, 12, "Closed", "car", -40, 200.0, None, 0.0),
            (1, 13, "Active", "card", -40, 100.0, 50.0, 5.0),
            (1, 14, "Closed", None, -100, None, 0.0, 0.0),
            (2, 21, "Closed", "card", -5, 0.0, 0.0, 0.0),
            (3, 31, "Active", "car", -7, 0.0, 30.0, 0.0),
            (3, 32, "Sold", "car", -27, 0.0, 0.0, 6.0),
        ],
        "sk_id_curr int, sk_id_bureau int, credit_active string, credit_type string, days_credit int, "
        "amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_overdue double",
    )
    balance_rows = [
        (11, 0, "C"),
        (11, -1, "0"),
        (11, -4, "X"),
        (12, -4, "1"),
        (12, -5, "0"),
        (21, -3, "C"),
        (99, -1, "2"),
    ]
    balance_df = table(
        spark,
        [(row_no, *row) for row_no, row in enumerate(balance_rows)],
        "row_no int, sk_id_bureau int, months_balance int, status string",
    )
    assert_same_rows(
        bureau.build_bureau_features(
            credits_df, bureau.aggregate_credit_balances(balance_df)
        ),
        [
            (
                1,
                -47.5,
                75.25,
                0.25,
                2.5,
                2,
                3,
                4,
                2,
                22.5,
                math.sqrt(450),
                0.25,
                0.1,
                -49.25,
                -49.25,
            ),
            (2, -5.0, 0.0, 0.0, 0.0, 1, 1, 1, 0, 0.0, -99.0, -99.0, -99.0, 1.0, 0.0),
            (3, -17.0, 0.0, 15.0, 3.0, 2, 1, 2, 1, 10.0, -99.0, INF, 0.2, -99.0, -99.0),
        ],
    )


def test_stored_train_and_test_tables_have_same_columns(spark, tables, tmp_path):
    layout = FeatureMatrix.build(FeatureInputs.prepare(tables), str(tmp_path)).layout
    for data_set, name in (("train", TRAIN), ("test", TEST)):
        stored_df = spark.read.parquet(f"{tmp_path}/matrix/data_set={data_set}")
        assert stored_df.columns == ["sk_id_curr", "target", *layout.features]
        assert stored_df.count() == tables[name].count()
    assert len(layout.history) == 46
    renamed_columns = {
        "cnt_instalment_pos_cash",
        "months_balance_cc",
        "amt_annuity_bureau",
        "amt_credit_prev_app",
    }
    assert renamed_columns < set(layout.history)
    assert sorted(path.name for path in (tmp_path / "dictionaries").glob("*/")) == [
        TRAIN,
        schema.PREVIOUS,
    ]


def test_csv_files_without_row_numbers_produce_same_features(
    spark, tiny_dir, tables, tmp_path
):
    for name, df in tables.items():
        sorted_df = df.coalesce(1).sortWithinPartitions("row_no").drop("row_no")
        file_name = name.replace("pos_cash", "POS_CASH")
        write_csv(
            sorted_df.toDF(*map(str.upper, sorted_df.columns)),
            f"{tmp_path}/{file_name}.csv",
        )
    matrix = features.feature_matrix(spark, str(tmp_path))
    assert_same_table(matrix.toArrow(), run_sql(features_sql.FEATURE_MATRIX, tiny_dir))


def test_extra_columns_become_features_based_on_data_type(tables, tmp_path):
    extra_columns = {
        "flag": lit(True),
        "note": lit("x"),
        "day": expr("DATE'2020-01-01'"),
        "fee": expr("2.5BD"),
    }
    extended_tables = {
        name: df.withColumns(extra_columns) for name, df in tables.items()
    }
    matrix = FeatureMatrix.build(FeatureInputs.prepare(extended_tables), str(tmp_path))
    expected = {
        "flag": 1,
        "note": 0,
        "day": 0,
        "fee": 2.5,
        "fee_pos_cash": 2.5,
        "day_nunique_cc": 1,
        "flag_bureau": 1,
        "note_balance": 0,
        "fee_balance": 2.5,
        "note_prev_app": 0,
    }
    assert (
        matrix.rows.agg(*(F.max(name).alias(name) for name in expected))
        .first()
        .asDict()
        == expected
    )


@pytest.mark.parametrize(
    ("name", "spoil", "message"),
    [
        (
            BUREAU,
            lambda df: df.drop("days_credit"),
            "bureau lacks the column days_credit",
        ),
        (
            BUREAU,
            lambda df: df.withColumn("credit_active", lit(1)),
            "bureau.credit_active is int, not text",
        ),
        (
            TRAIN,
            lambda df: df.withColumn("fold", lit(1)),
            "application_train.fold has a reserved name",
        ),
        (
            TEST,
            lambda df: df.drop("amt_income"),
            r"lack columns of application_train: amt_income \(number\)",
        ),
        (TEST, lambda df: df.withColumn("car_age", lit("old")), r"car_age \(number\)"),
    ],
)
def test_feature_inputs_reject_invalid_schemas(tables, name, spoil, message):
    with pytest.raises(InputError, match=message):
        FeatureInputs.prepare(tables | {name: spoil(tables[name])})


@pytest.mark.parametrize(
    ("name", "spoil", "message"),
    [
        (
            schema.INSTALLMENTS,
            lambda df: df.drop("sk_id_curr"),
            "lacks the column sk_id_curr",
        ),
        (TEST, lambda df: df.select(*reversed(df.columns)), "in this order"),
        (
            TRAIN,
            lambda df: df.withColumn("target", col("target") * 2),
            "must be 0 or 1, but .* has 2",
        ),
        (
            TRAIN,
            lambda df: df.withColumn("target", nullif("target", lit(1))),
            "has None",
        ),
        (
            TEST,
            lambda df: df.union(df.limit(1)),
            "application_test.sk_id_curr must be unique",
        ),
        (
            BUREAU,
            lambda df: df.union(df.limit(1)),
            "bureau.sk_id_bureau must be unique",
        ),
    ],
)
def test_validation_raises_descriptive_errors(tables, name, spoil, message):
    with pytest.raises(InputError, match=message):
        validate(tables | {name: spoil(tables[name])})


def test_debug_head_tables_limit_rows_and_preserve_schema(spark, small_dir, tmp_path):
    inputs.debug_head_tables(spark, small_dir, str(tmp_path))
    full_tables = read_tables(spark, small_dir, schema.RAW_TABLES)
    for name, head_df in read_tables(spark, str(tmp_path), schema.RAW_TABLES).items():
        assert head_df.dtypes == full_tables[name].dtypes
        assert head_df.count() == min(10_000, full_tables[name].count())
