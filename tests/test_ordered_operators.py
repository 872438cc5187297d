"""Test running totals, ranks, event gaps, folds and `head` against brute-force results on synthetic data."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskframe.operators import slicing
from riskframe.operators.folds import split_fold, with_stratified_folds
from riskframe.operators.gaps import GapSummary, with_event_gaps
from riskframe.operators.head import head
from riskframe.operators.ranking import with_average_rank, with_place
from riskframe.operators.slicing import SLICE, with_preceding_aggregates, with_slices
from tests.comparison import assert_same_rows
from tests.made_up import INF, NAN, table


def generate_skewed_rows(n):
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(50)}"]),
            i,
            rng.randint(-9, 9),
        )
        for i in range(n)
    ]


def compute_expected_preceding_aggregates(rows):
    for group, position, amount in rows:
        preceding_amounts = [a for g, p, a in rows if g == group and p < position]
        yield group, position, amount, sum(preceding_amounts), max(
            preceding_amounts, default=None
        )


def compute_preceding_aggregates(spark, rows):
    df = table(spark, rows, "g string, i bigint, amount int")
    return with_preceding_aggregates(
        df,
        ["g"],
        col("i"),
        ["i"],
        sums={"sum": col("amount")},
        maxima={"max": col("amount")},
    )


def test_preceding_sums_and_maxima(spark, any_size):
    rows = generate_skewed_rows(600)
    assert_same_rows(
        compute_preceding_aggregates(spark, rows),
        compute_expected_preceding_aggregates(rows),
    )


def test_result_is_exact_when_skew_sample_is_capped(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_PROBES", 40)
    rows = generate_skewed_rows(600)
    assert_same_rows(
        compute_preceding_aggregates(spark, rows),
        compute_expected_preceding_aggregates(rows),
    )


def test_large_groups_are_split_into_bounded_ordered_slices(spark, as_if_huge):
    sliced_df = with_slices(
        table(spark, generate_skewed_rows(600), "g string, i bigint, amount int"),
        ["g"],
        col("i"),
        ["i"],
    )
    rows = sliced_df.orderBy("i").collect()
    for group in ("hot", None):
        slice_ids = [row[SLICE] for row in rows if row.g == group]
        assert slice_ids == sorted(slice_ids)
        assert max(Counter(slice_ids).values()) <= 48
    assert all(row[SLICE] is None for row in rows if row.g and row.g.startswith("cold"))


def test_small_groups_are_not_split(spark):
    assert (
        with_slices(spark.range(500).withColumn("g", lit(1)), ["g"], col("id"), ["id"])
        is None
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.sampled_from([0.0, -0.0, 0.5, INF, -INF]) | st.floats(allow_nan=False),
        min_size=60,
        max_size=150,
    )
)
def test_average_ranks(spark, any_size, values):
    df = table(
        spark,
        [("g", i, value) for i, value in enumerate(values)],
        "g string, i int, value double",
    )
    expected = [
        (i, sum(v < value for v in values) + (values.count(value) + 1) / 2)
        for i, value in enumerate(values)
    ]
    assert_same_rows(
        with_average_rank(df, ["g"], "value", ["i"]).select("i", "avg_rank"), expected
    )


def test_scores_equal_to_nine_decimals_have_same_rank(spark):
    df = table(
        spark,
        [(0, 1, 0.7), (0, 2, 0.7 + 1e-12), (0, 3, 0.6), (0, 4, None)],
        "g int, i int, score double",
    )
    assert_same_rows(
        with_place(df, ["g"], "score", ["i"]).select("i", "place"),
        [(1, 1), (2, 1), (3, 3), (4, None)],
    )


def test_event_gaps(spark):
    events = [(1, 11, -10), (1, 13, -40), (1, 12, -40), (1, 14, None), (None, 9, 0)]
    events += [(2, 21, 2**31 - 1), (2, 22, -(2**31))]
    gaps_df = with_event_gaps(
        table(spark, events, "key int, id int, day int"), "key", "day", "id"
    )
    assert_same_rows(
        gaps_df.select("id", "recency_no", "gap"),
        [
            (11, 1, 0),
            (12, 2, 30),
            (13, 3, 0),
            (14, 4, 0),
            (21, 1, 0),
            (22, 2, 2**32 - 1),
            (9, None, None),
        ],
    )


def test_equal_gaps_have_exactly_zero_stddev(spark, any_size):
    events_df = table(
        spark,
        [(1, 49.0 * step) for step in range(300)] + [(1, NAN)],
        "key int, day double",
    )
    (row,) = GapSummary("key", "day").of(events_df).collect()
    assert (row.n_events, row.n_gaps, row.gap_std) == (301, 299, 0.0)


def get_fold_assignments(df, **options):
    return {
        row.id: (row.label, row.fold)
        for row in with_stratified_folds(df, "id", "label", **options).collect()
    }


def test_folds_are_balanced_shuffled_and_deterministic(spark, any_size):
    df = spark.range(403).selectExpr("id", "int(id % 10 = 0) AS label")
    folds = get_fold_assignments(df)
    counts = Counter(folds.values())
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    for lag in (1, 5):
        assert (
            0.1 < sum(folds[i][1] == folds[i + lag][1] for i in range(390)) / 390 < 0.3
        )
    assert (
        get_fold_assignments(
            df.repartition(7).withColumn("id", col("id").cast("smallint"))
        )
        == folds
    )
    assert get_fold_assignments(df, seed=1) != folds


def test_split_fold_returns_disjoint_train_and_validation_sets(spark):
    df = with_stratified_folds(
        spark.range(33).selectExpr("id", "int(id < 10) AS label"), "id", "label"
    )
    train_df, validation_df = split_fold(df, 2)
    assert sorted(
        row.id for row in train_df.collect() + validation_df.collect()
    ) == list(range(33))
    assert validation_df.filter("label = 1").count() == 2


@pytest.mark.parametrize("n_rows", [0, 1, 37, 200, 500])
def test_head_selects_first_rows_by_order_column(spark, n_rows):
    numbers = random.Random(2).sample(range(-1000, 5000), 200)
    head_df = head(
        table(
            spark,
            [(number, str(number)) for number in numbers],
            "no bigint, text string",
        ),
        "no",
        n_rows,
    )
    assert_same_rows(
        head_df, [(number, str(number)) for number in sorted(numbers)[:n_rows]]
    )
