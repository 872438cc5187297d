"""Cross-validation of boosted trees, and reports on the fold models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.learning.boosting import (
    Boosting,
    SharedBins,
    as_examples,
    best_rounds,
    fit_trees,
    fit_with_early_stopping,
    held_out_auc,
)
from riskframe.learning.ensemble import TreeEnsemble
from riskframe.learning.nodes import NODE_COLUMNS, NodeTotals
from riskframe.operators.columns import create_small_df, union_all
from riskframe.operators.folds import FOLD, N_FOLDS, split_fold
from riskframe.schema import InputError
from riskframe.session import map_concurrently
from riskframe.sources.folders import checkpoint

# Each depth level of a block of trees takes one pass, with one task per partition. Using few partitions limits
# task overhead on small datasets, and capping partition size bounds the work per task on large ones.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 500_000


def repartition_for_training(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort the rows by key so that row subsampling is reproducible.

    The shuffle partition count is a proxy for cluster size that stays stable as executors are added or removed.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        2,
        min(shuffle_partitions, n_rows // _MIN_PARTITION_ROWS),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )
    return checkpoint(
        rows.repartition(n_partitions, col(key).cast("string")).sortWithinPartitions(
            key
        )
    )


@dataclass(frozen=True)
class FoldResult:
    """A fold's model and held-out metrics. The AUC is ``None`` unless the held-out rows contain both classes."""

    fold: int
    model: TreeEnsemble
    n_held_out: int
    auc: float | None
    curve: list[float]
    """The held-out AUC after each round evaluated during early stopping."""

    def to_record(self) -> dict[str, Any]:
        """Convert the result to a JSON-serializable dict."""
        return vars(self) | {"model": vars(self.model)}

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> FoldResult:
        """Restore a result from the output of :meth:`to_record`."""
        return cls(**{**record, "model": TreeEnsemble(**record["model"])})


class CrossValidator:
    """Fits models on labelled rows with a ``fold`` column. The rows are partitioned once and reused across fits."""

    def __init__(
        self, rows: DataFrame, key: str, label_col: str, n_folds: int = N_FOLDS
    ) -> None:
        self._key, self._label = key, label_col
        self.folds = range(n_folds)
        self._class_sizes: dict[int, dict[int, int]] = {fold: {} for fold in self.folds}
        for fold, label, count in rows.groupBy(FOLD, label_col).count().collect():
            self._class_sizes[fold][label] = count
        if sum(1 for sizes in self._class_sizes.values() if sizes) < 2:
            raise InputError("There are too few training rows to cross-validate")
        self._rows = repartition_for_training(
            rows, key, sum(sum(sizes.values()) for sizes in self._class_sizes.values())
        )
        self._bins: dict[int, SharedBins] = {}

    def for_many_fits(self, features: Sequence[str], seed: int) -> CrossValidator:
        """Return a validator that reads and bins each fold once for all large fits on subsets of ``features``."""

        def build_bins(fold: int) -> SharedBins:
            return SharedBins(
                split_fold(self._rows, fold)[0], features, self._label, seed
            )

        validator = copy(self)
        validator._bins = dict(
            zip(
                self.folds,
                map_concurrently(self._rows.sparkSession, build_bins, self.folds),
            )
        )
        return validator

    def fit_fold(
        self,
        fold: int,
        features: Sequence[str],
        boosting: Boosting,
        early_stopping: bool = True,
    ) -> FoldResult:
        """Fit on all other folds and evaluate on this one.

        Early stopping also selects the best round on the held-out rows, so their AUC is slightly optimistic.
        """
        train_df, held_out_df = split_fold(self._rows, fold)
        n_held_out = sum(self._class_sizes[fold].values())
        is_auc_defined = len(self._class_sizes[fold]) > 1
        bins = self._bins.get(fold)
        if is_auc_defined and early_stopping:
            model, curve = fit_with_early_stopping(
                train_df, held_out_df, features, self._label, boosting, bins
            )
            return FoldResult(fold, model, n_held_out, curve[model.n_trees - 1], curve)
        model = fit_trees(train_df, features, self._label, boosting, bins)
        auc = held_out_auc(model, held_out_df, self._label) if is_auc_defined else None
        return FoldResult(fold, model, n_held_out, auc, [])

    def fit_all(
        self, features: Sequence[str], boosting: Boosting, early_stopping: bool = True
    ) -> list[FoldResult]:
        """Fit all fold models concurrently."""
        return map_concurrently(
            self._rows.sparkSession,
            lambda fold: self.fit_fold(fold, features, boosting, early_stopping),
            self.folds,
        )

    def out_of_fold_scores(self, results: Iterable[FoldResult]) -> DataFrame:
        """Return each row's out-of-fold ``score`` and the ``fold_auc`` of its fold."""
        return union_all(
            split_fold(self._rows, result.fold)[1].select(
                self._key,
                self._label,
                FOLD,
                result.model.score().alias("score"),
                lit(result.auc).cast("double").alias("fold_auc"),
            )
            for result in results
        )

    def has_both_classes(self, fold: int) -> bool:
        """Check whether a fold's held-out and training sets each contain both classes."""
        train_labels = {
            label
            for other in self.folds
            if other != fold
            for label in self._class_sizes[other]
        }
        return len(self._class_sizes[fold]) > 1 and len(train_labels) > 1

    def tree_table(self, result: FoldResult, boosting: Boosting) -> DataFrame:
        """Return the tree nodes of a fold's model, with per-node totals over its training rows."""
        model = result.model
        examples_df = as_examples(
            split_fold(self._rows, result.fold)[0],
            model.features,
            self._label,
            boosting,
        )
        totals = NodeTotals.measure(
            model, examples_df.withColumn("margin", lit(model.base))
        )
        rows = (row | {FOLD: result.fold} for row in totals.rows())
        return create_small_df(
            self._rows.sparkSession, rows, f"{FOLD} int, {NODE_COLUMNS}"
        )

    def refit(self, features: Sequence[str], boosting: Boosting) -> TreeEnsemble:
        """Fit one model on the rows of all folds."""
        return fit_trees(self._rows, features, self._label, boosting)


def mean_auc(results: Iterable[FoldResult]) -> float | None:
    """Return the unweighted mean AUC, skipping folds where it is undefined."""
    aucs = [result.auc for result in results if result.auc is not None]
    return fmean(aucs) if aucs else None


def weighted_auc(results: Iterable[FoldResult]) -> float | None:
    """Return the mean AUC weighted by held-out size, skipping folds where it is undefined."""
    scored_folds = [result for result in results if result.auc is not None]
    return (
        fmean([r.auc for r in scored_folds], [r.n_held_out for r in scored_folds])
        if scored_folds
        else None
    )


def fold_summary(spark: SparkSession, results: Sequence[FoldResult]) -> DataFrame:
    """Return each fold's held-out size, final tree count and AUC, plus the mean AUC across folds."""
    rows = (
        vars(result) | {"n_trees": result.model.n_trees, "mean_auc": mean_auc(results)}
        for result in results
    )
    return create_small_df(
        spark,
        rows,
        "fold int, n_held_out bigint, n_trees int, auc double, mean_auc double",
    )


def stopping_curves(
    spark: SparkSession, results: Iterable[FoldResult], tree_limit: int
) -> DataFrame:
    """Return one row per fold and round with its held-out AUC, the best round so far and whether it was selected."""
    rows = (
        {
            FOLD: result.fold,
            "round_no": round_no,
            "tree_limit": tree_limit,
            "auc": auc,
            "best_round": best_round,
            "is_chosen": round_no == result.model.n_trees,
        }
        for result in results
        for round_no, (auc, best_round) in enumerate(
            zip(result.curve, best_rounds(result.curve)), start=1
        )
    )
    schema = "fold int, round_no int, tree_limit int, auc double, best_round int, is_chosen boolean"
    return create_small_df(spark, rows, schema)


def top_features(
    spark: SparkSession, model: TreeEnsemble, n_features: int
) -> DataFrame:
    """Return the top features by split count, with the model's ``total_splits``. Ties are broken by name."""
    counts = model.split_counts()
    rows = (
        {
            "place": rank,
            "feature": name,
            "n_splits": counts[name],
            "total_splits": sum(counts.values()),
        }
        for rank, name in enumerate(_sort_by_split_count(counts)[:n_features], start=1)
    )
    return create_small_df(
        spark, rows, "place int, feature string, n_splits bigint, total_splits bigint"
    )


def feature_usage(spark: SparkSession, results: Sequence[FoldResult]) -> DataFrame:
    """Return ``n_splits`` per fold and feature, with the mean across folds and the rank (``place``) by that mean."""
    counts = {result.fold: result.model.split_counts() for result in results}
    means = {
        name: fmean(fold_counts[name] for fold_counts in counts.values())
        for name in results[0].model.features
    }
    rows = (
        {
            FOLD: fold,
            "feature": name,
            "n_splits": fold_counts[name],
            "mean_splits": means[name],
            "place": rank,
        }
        for rank, name in enumerate(_sort_by_split_count(means), start=1)
        for fold, fold_counts in counts.items()
    )
    return create_small_df(
        spark,
        rows,
        "fold int, feature string, n_splits bigint, mean_splits double, place int",
    )


def _sort_by_split_count(split_counts: Mapping[str, float]) -> list[str]:
    return sorted(split_counts, key=lambda name: (-split_counts[name], name))
