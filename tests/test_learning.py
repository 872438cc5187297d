"""Test cross-validation metrics and hyperparameter search on synthetic data."""

import json
import math
from dataclasses import replace
from statistics import fmean

import pytest
from riskframe.learning.cross_validation import (
    FoldResult,
    mean_auc,
    top_features,
    weighted_auc,
)
from riskframe.learning.search import SEARCH_SPACE, suggest_parameters
from riskframe.sources.folders import checkpoint

FEATURES = ["signal", "awkward", "noise", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "int(id % 5) AS fold",
        "rand(1) AS signal",
        "array(double('inf'), double('-inf'), double('nan'), NULL, 1e300, 1)[int(id % 6)] AS awkward",
        "int(rand(2) * 100) AS noise",
        "7 AS constant",
    )
    return checkpoint(
        features_df.selectExpr(
            "*", "int(rand(3) < signal * if(id % 6 = 0, 0.2, 0.9)) AS label"
        )
    )


def test_mean_and_weighted_auc_across_folds():
    results = [
        FoldResult(fold, None, n, auc, [])
        for fold, (n, auc) in enumerate([(3, 0.8), (2, 0.6), (9, None)])
    ]
    assert (mean_auc(results), weighted_auc(results)) == pytest.approx((0.7, 0.72))
    assert mean_auc(results[2:]) is None and weighted_auc(results[2:]) is None


def search(n_trials, seed):
    history = []
    for _ in range(n_trials):
        params = suggest_parameters(SEARCH_SPACE, history, n_random=30, seed=seed)
        history.append(
            (
                params,
                -abs(math.log10(params["learning_rate"]) + 1.5)
                - abs(params["subsample"] - 0.8),
            )
        )
    return history


def test_suggested_parameters_are_in_bounds_and_reproducible():
    history = search(60, seed=1)
    assert history == search(60, seed=1) and history != search(60, seed=2)
    for params, _ in history:
        for name, bounds in SEARCH_SPACE.items():
            assert bounds.low <= params[name] <= bounds.high
            assert isinstance(params[name], int) == (bounds.scale == "integer")


@pytest.mark.parametrize("seed", range(5))
def test_guided_search_outperforms_random_search(seed):
    scores = [score for _, score in search(100, seed)]
    assert fmean(scores[30:]) > fmean(scores[:30]) / 2
