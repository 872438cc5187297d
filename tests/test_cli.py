"""Test the command-line interface."""

import pytest

from riskframe import schema
from riskframe.cli import main, get_builtin_queries
from riskframe.plans.deliveries import DeliveryIngestionStore
from riskframe.sources.csv_files import write_csv
from riskframe.sources.prediction_store import PredictionStore
from riskframe.sources.tables import read_table, read_tables


def test_all_queries_are_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__
        for name, query in get_builtin_queries().items()
    )


def test_query_prints_results(spark, tiny_dir, capsys):
    assert main(["query", "debt_ratios", tiny_dir, "--rows", "2"]) == 0
    assert "debt_credit_ratio" in capsys.readouterr().out


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["train", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "no input called application_train" in caplog.text


def test_rejects_unknown_hyperparameter(capsys):
    with pytest.raises(SystemExit):
        main(["train", "in", "out", "--set", "drop_rate=0.1"])
    assert "no parameter 'drop_rate'" in capsys.readouterr().err


def test_stream_ingests_only_new_files_on_restart(spark, tiny_dir, tmp_path):
    lines = read_table(spark, tiny_dir, schema.BUREAU_LINES)
    for batch_df in (lines.filter("row_no < 80"), lines.filter("row_no >= 80")):
        batch_df.write.mode("append").parquet(f"{tmp_path}/{schema.BUREAU_LINES}")
        assert (
            main(
                [
                    "stream",
                    str(tmp_path),
                    f"{tmp_path}/out",
                    "--table",
                    schema.BUREAU_LINES,
                ]
            )
            == 0
        )
    assert (
        sum(
            row.n_lines
            for row in DeliveryIngestionStore(spark, f"{tmp_path}/out")
            .tally()
            .collect()
        )
        == lines.count()
    )


def test_train_with_downcast_types(spark, tiny_dir, tmp_path):
    assert main(["train", tiny_dir, str(tmp_path), "--trees", "1", "--narrow"]) == 0
    assert [
        row.n_trees
        for row in spark.read.csv(f"{tmp_path}/fold_aucs", header=True).collect()
    ] == ["1"] * 5


def test_csv_to_stored_predictions_end_to_end(spark, tiny_dir, tmp_path):
    for name, df in read_tables(spark, tiny_dir, schema.RAW_TABLES).items():
        write_csv(df, f"{tmp_path}/raw/{name}.csv")
    tables_dir, models_dir, store_dir = (
        str(tmp_path / name) for name in ("tables", "models", "store")
    )
    assert main(["load", f"{tmp_path}/raw", tables_dir]) == 0
    assert (
        main(
            [
                "fit",
                tables_dir,
                models_dir,
                "--trees",
                "2",
                "--set",
                "max_depth=2",
                "--recipe",
                "null-aware",
            ]
        )
        == 0
    )
    for _ in range(2):
        assert (
            main(
                [
                    "score",
                    f"{tmp_path}/raw",
                    store_dir,
                    "--models",
                    models_dir,
                    "--batch",
                    "monday",
                ]
            )
            == 0
        )
    assert (
        PredictionStore(spark, store_dir).read().count()
        == read_table(spark, tiny_dir, schema.TEST).count()
    )


def test_tuned_model_scores_new_applications(spark, tiny_dir, tmp_path):
    assert (
        main(["tune", tiny_dir, f"{tmp_path}/search", "--trees", "1", "--trials", "1"])
        == 0
    )
    (model_path,) = tmp_path.glob("search/model_*")
    assert (
        main(
            [
                "score",
                tiny_dir,
                f"{tmp_path}/store",
                "--models",
                str(model_path),
                "--batch",
                "monday",
            ]
        )
        == 0
    )
    predictions_df = PredictionStore(spark, f"{tmp_path}/store").read()
    assert predictions_df.count() == read_table(spark, tiny_dir, schema.TEST).count()
