"""Test incrementally updated tables and the jobs that maintain them. All test data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from riskframe.plans.deliveries import CreditStore
from riskframe.queries import scores, searches
from riskframe.schema import BUREAU_DELIVERY_FIELDS, InputError
from riskframe.sources import folders
from riskframe.sources.csv_files import write_csv
from riskframe.sources.prediction_store import PredictionStore
from riskframe.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.made_up import table


def create_key_value_df(spark, *rows):
    return table(spark, rows, "key int, value string")


def test_temporary_folder_is_created_in_checkpoint_dir_and_removed(spark):
    with folders.temporary_folder(spark, "test") as folder:
        assert Path(folder).is_dir() and Path(folder).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(folder).exists()


def test_writers_refuse_to_overwrite_external_files(spark, tmp_path):
    (tmp_path / "inputs").mkdir()
    external_file = tmp_path / "inputs" / "bureau.parquet"
    external_file.write_text("keep me")
    for write in (folders.write_parquet, write_csv):
        for path in (external_file, external_file.parent):
            with pytest.raises(FileExistsError, match="not written by this library"):
                write(create_key_value_df(spark, (1, "a")), str(path))
    assert external_file.read_text() == "keep me"


def test_saved_runs_are_immutable(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path / "store"))
    store.save_runs(table(spark, [("004e17", 0.1)], "run_id string, score double"))
    store.save_runs(
        table(spark, [("004e17", 0.9), ("000123", 0.2)], "run_id string, score double")
    )
    assert_same_rows(store.read(), [("004e17", 0.1), ("000123", 0.2)])


def test_disabled_store_writes_nothing(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path / "store"), enabled=False)
    store.save_runs(table(spark, [("a", 0.1)], "run_id string, score double"))
    assert not store.save_part(table(spark, [(0.1,)], "score double"), "a", "part")
    assert not (tmp_path / "store").exists()


def create_credits_df(spark, *id_pairs):
    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in BUREAU_DELIVERY_FIELDS.items()
    )
    return table(
        spark,
        [
            (*ids, "Active", "c", "t", -5, 0, 0, 10.0, 5.0, 0.0, None)
            for ids in id_pairs
        ],
        schema_ddl,
    )


def create_raw_lines_df(spark, *rows):
    lines = [
        (row_no, "f.csv", f"{credit_id},{applicant_id},Closed,c,t,-9,0,0,{amount},0,0,")
        for row_no, credit_id, applicant_id, amount in rows
    ]
    return table(spark, lines, "row_no bigint, file_name string, line_text string")


def test_replayed_and_stale_batches_leave_credits_unchanged(spark, tmp_path):
    store = CreditStore(spark, str(tmp_path))
    store.load(create_credits_df(spark, (11, 1), (12, 1)))
    lines_df = create_raw_lines_df(
        spark, (5, 12, 1, 50), (6, 12, 1, 60), (7, 13, 2, 70), (8, 11, 1, "30d")
    )
    expected = [(11, 10.0, "kept"), (12, 60.0, "updated"), (13, 70.0, "inserted")]
    for batch_id, batch_df in {
        "monday": lines_df,
        "again": lines_df,
        "older": create_raw_lines_df(spark, (1, 13, 2, 1)),
    }.items():
        store.merge(batch_df, batch_id)
        assert_same_rows(
            store.read().select("sk_id_bureau", "amt_credit_sum", "origin"), expected
        )
    quarantined_row = (8, "f.csv", "11,1,Closed,c,t,-9,0,0,30d,0,0,", "bad_number")
    assert_same_rows(store.inbox.quarantine.read("monday"), [quarantined_row])


def test_merge_applies_new_batches_and_rejects_conflicting_batch_ids(spark, tmp_path):
    store = CreditStore(spark, str(tmp_path))
    store.load(create_credits_df(spark, (11, 1)))
    first_df, second_df, third_df, fourth_df = (
        create_raw_lines_df(spark, (row_no, 20 + row_no, 1, 50)) for row_no in range(4)
    )
    batch_ids = [store.merge(batch_df) for batch_df in (first_df, second_df, first_df)]
    assert batch_ids[0] == batch_ids[2] != batch_ids[1]
    assert store.merge(third_df, "monday") == store.merge(third_df, "monday")
    with pytest.raises(InputError, match="stands for other rows"):
        store.merge(fourth_df, "monday")
    assert_same_rows(store.read().select("sk_id_bureau"), [(11,), (20,), (21,), (22,)])
    assert store.inbox.reports.read().count() == 3


def test_rerun_overwrites_score_files(spark, tiny_dir, awkward_dir, tmp_path):
    scores.write_submissions(spark, awkward_dir, str(tmp_path))
    submissions_df = scores.write_submissions(spark, tiny_dir, str(tmp_path))
    assert (
        submissions_df.count()
        == 2 * read_table(spark, tiny_dir, "application_test").count()
    )
    assert sorted(path.name for path in tmp_path.glob("*/")) == [
        "hmean_rank_sub",
        "mean_sub",
    ]
    assert {
        part_file.read_text().splitlines()[0] for part_file in tmp_path.glob("*/*.csv")
    } == {"SK_ID_CURR,TARGET"}


def test_rerun_overwrites_trial_export(spark, tiny_dir, awkward_dir, tmp_path):
    searches.trial_results(spark, awkward_dir, str(tmp_path))
    results_df = searches.trial_results(spark, tiny_dir, str(tmp_path))
    exported_df = spark.read.csv(str(tmp_path / "trial_results"), header=True)
    assert_same_rows(
        exported_df.select(
            *(col(name).cast(dtype) for name, dtype in results_df.dtypes)
        ),
        results_df,
    )
