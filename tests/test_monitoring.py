"""Test drift, gains tables, AUC by history count and repayment metrics against hand-computed results."""

from math import log

import pytest

from riskframe import schema
from riskframe.operators.bands import gains_table, population_stability
from riskframe.plans import repayments, runs
from riskframe.queries import features
from riskframe.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.made_up import NAN, table


def test_psi_detects_shift_away_from_dominant_value(spark):
    rows = (
        [("flag", 1.0, False)] * 95
        + [("flag", 0.0, False)] * 5
        + [("flag", 0.0, True)] * 100
    )
    rows += [
        ("steady", value, is_new)
        for value in (1.0, 2.0, 3.0, None)
        for is_new in (False, True)
    ]
    expected_psi = (100.5 - 5.5) / 101 * log(100.5 / 5.5) + (0.5 - 95.5) / 101 * log(
        0.5 / 95.5
    )
    psi_df = population_stability(
        table(spark, rows, "g string, value double, is_new boolean"),
        ["g"],
        "value",
        "is_new",
    )
    assert_same_rows(
        psi_df, [("flag", 0.0, 0.0, expected_psi), ("steady", 0.25, 0.25, 0.0)]
    )
    assert expected_psi > 0.25


def test_drift_reports_missing_rates_of_raw_applications(spark, small_dir):
    drift = {
        row.feature: row for row in features.feature_drift(spark, small_dir).collect()
    }
    assert drift["ext_score_1"].train_missing_share == pytest.approx(0.5, abs=0.03)
    for name, column in (
        (schema.TRAIN, "train_missing_share"),
        (schema.TEST, "test_missing_share"),
    ):
        missing_rates = (
            read_table(spark, small_dir, name)
            .drop("sk_id_curr", "row_no", "target")
            .toPandas()
            .isna()
            .mean()
        )
        assert {
            feature: drift[feature][column] for feature in missing_rates.index
        } == pytest.approx(missing_rates.to_dict())


def test_gains_table_assigns_tied_scores_to_same_band(spark):
    rows = [
        ("g", 0.9, 1),
        ("g", 0.5, 1),
        ("g", 0.5, 0),
        ("g", 0.5, 0),
        ("g", 0.2, 1),
        ("g", 0.1, 0),
        ("g", None, 1),
    ]
    bands_df = gains_table(
        table(spark, rows, "g string, score double, label int"),
        ["g"],
        "score",
        "label",
        n_bands=6,
    )
    assert_same_rows(
        bands_df.select(
            "band", "n_rows", "mean_score", "positive_rate", "lift", "captured"
        ),
        [
            (1, 1, 0.9, 1.0, 2.0, 1 / 3),
            (2, 3, 0.5, 1 / 3, 2 / 3, 2 / 3),
            (5, 1, 0.2, 1.0, 2.0, 1.0),
            (6, 1, 0.1, 0.0, 0.0, 1.0),
        ],
    )


def test_auc_is_grouped_by_history_count(spark):
    history_keys = {
        schema.POS_CASH: [3, 3, 4],
        schema.CREDIT_CARD: [],
        schema.BUREAU: [3, 5, None],
        schema.PREVIOUS: [4, 5],
    }
    tables = {
        name: table(spark, [(key,) for key in keys], "sk_id_curr bigint")
        for name, keys in history_keys.items()
    }
    tables[schema.TRAIN] = table(
        spark, [(1, 0), (2, 1), (3, 1), (4, 0), (5, 0)], "sk_id_curr bigint, target int"
    )
    scores = [
        ("r", 0, key, "valid", score)
        for key, score in enumerate([0.1, 0.2, 0.5, 0.5, 0.7, 0.9], start=1)
    ]
    predictions_df = table(
        spark,
        scores,
        "run_id string, fold int, sk_id_curr bigint, data_set string, score double",
    )
    assert_same_rows(
        runs.compute_auc_by_history_count(predictions_df, tables),
        [("r", 0, 2, 1, 1.0), ("r", 2, 3, 1, 0.25)],
    )


def test_reconciles_payments_with_instalments(spark):
    schema_ddl = (
        "row_no bigint, sk_id_curr bigint, sk_id_prev bigint, instalment_no int,"
        " days_due int, days_paid int, amt_instalment double, amt_payment double"
    )
    payments = [
        (1, 7, 70, 1, -90, -95, 80.0, 60.0),
        (2, 7, 70, 1, -92, -88, 100.0, 60.0),
        (3, 7, 70, 2, -60, -1, 100.0, NAN),
        (4, 7, 71, 1, -30, -35, 50.0, 25.0),
        (5, 7, None, 1, -30, -5, 50.0, 50.0),
        (6, 8, 80, 1, None, -5, -3.0, 9.0),
    ]
    summary_df = repayments.summarise_instalments(
        repayments.reconcile_payments(table(spark, payments, schema_ddl))
    )
    assert_same_rows(
        summary_df, [(7, 2, 3, 1, 1, 2.0, 4, 0.5), (8, 1, 1, 0, 0, None, None, None)]
    )
