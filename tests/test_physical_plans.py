"""Test the physical plan properties that jobs need in order to scale to much larger datasets."""

import re
from pathlib import Path

import pytest

from riskframe import schema
from riskframe.learning.cross_validation import repartition_for_training
from riskframe.operators.joins import lookup_join
from riskframe.operators.slicing import sample_for_skew
from riskframe.plans.features import FeatureInputs, Featurizer
from riskframe.plans.histories import union_applications
from riskframe.queries import histories, scores, searches
from riskframe.session import BROADCAST_THRESHOLD_KEY, session_settings
from riskframe.sources.folders import get_shared_folder
from riskframe.sources.tables import read_table, read_tables

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
    "collect_",
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


def test_feature_matrix_join_does_not_reshuffle_summaries(
    spark, tiny_dir, tmp_path, plan_of
):
    inputs = FeatureInputs.prepare(read_tables(spark, tiny_dir, schema.FEATURE_TABLES))
    featurizer = Featurizer.fit(inputs, str(tmp_path))
    plan = plan_of(featurizer.transform(union_applications(inputs.tables)))
    n_summary_shuffles = sum(
        len(extract_shuffle_keys(plan_of(summary_df)))
        for summary_df in featurizer.summaries
    )
    assert len(extract_shuffle_keys(plan)) == n_summary_shuffles + 1
    assert not [node for node in UNSCALABLE_PLAN_PATTERNS if node in plan]


def test_bureau_amounts_counts_and_categories_share_one_scan(spark, tiny_dir, plan_of):
    plan = plan_of(histories.bureau_features(spark, tiny_dir))
    assert plan.count("ReadSchema") == 3
    assert len(extract_shuffle_keys(plan)) == 6


def test_csv_input_is_materialised_once_and_supports_pruning_and_pushdown(
    spark, tmp_path, plan_of
):
    (tmp_path / "loans.csv").write_text("ID,AMOUNT,NOTE\n7,2.5,a\n8,NA,b\n9,4,c\n")
    shared_dir = Path(get_shared_folder(spark))
    existing_markers = set(shared_dir.glob("parsed-*/*/_SUCCESS"))
    filtered_df = (
        read_table(spark, str(tmp_path), "loans")
        .filter("amount > 3")
        .select("id", schema.ROW_NO)
    )
    assert filtered_df.collect() == [(9, 3)]
    assert len(set(shared_dir.glob("parsed-*/*/_SUCCESS")) - existing_markers) == 1
    plan = plan_of(filtered_df)
    assert "GreaterThan(amount,3.0)" in plan and "note:string" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    plan = plan_of(histories.credit_gap_deviation(spark, tiny_dir))
    assert "ReadSchema: struct<sk_id_curr:bigint,days_credit:int>" in plan
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan
    assert "EqualTo(data_set,test)" in plan_of(scores.fold_ranks(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        histories.credit_gaps,
        scores.fold_ranks,
        scores.fold_auc,
        searches.best_trial_so_far,
    ],
)
def test_windows_partition_large_groups_by_slice(
    spark, awkward_dir, as_if_huge, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not [node for node in UNSCALABLE_PLAN_PATTERNS if node in plan]


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 10 AS key")

    def create_lookup_df(text_length):
        return spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )

    spark.conf.set(BROADCAST_THRESHOLD_KEY, "5000")
    try:
        assert "BroadcastHashJoin" in plan_of(
            lookup_join(df, create_lookup_df(10), ["key"], ["id"])
        )
        assert "BroadcastHashJoin" not in plan_of(
            lookup_join(df, create_lookup_df(1000), ["key"], ["id"])
        )
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def count_scanned_rows(spark, df):
    """Return the number of rows read by the plan's only Parquet scan, after file and page skipping."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_batch_pushes_key_filter_down_to_saved_history(
    spark, tiny_dir, tmp_path, plan_of
):
    inputs = FeatureInputs.prepare(read_tables(spark, tiny_dir, schema.FEATURE_TABLES))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        featurizer = Featurizer.fit(inputs, str(tmp_path)).save()
    (history_df,) = featurizer.restricted_to(
        inputs.tables[schema.TEST].limit(1)
    ).summaries
    assert count_scanned_rows(spark, history_df) < featurizer.summaries[0].count() / 4


@pytest.mark.parametrize(
    ("n_rows", "shuffle_partitions", "expected"),
    [(500, 200, 2), (300_000, 8, 8), (300_000, 200, 30)],
)
def test_training_parallelism_depends_on_row_count_and_shuffle_partitions(
    spark, n_rows, shuffle_partitions, expected
):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    ):
        df = repartition_for_training(spark.range(n_rows), "id", n_rows)
    assert df.selectExpr("spark_partition_id()").distinct().count() == expected


def test_skew_sampling_has_no_single_task_bottleneck(spark, as_if_huge, plan_of):
    plan = plan_of(sample_for_skew(spark.range(10**6), ["id"]))
    assert not [
        node for node in ("TakeOrderedAndProject", "Limit", "Exchange") if node in plan
    ]
