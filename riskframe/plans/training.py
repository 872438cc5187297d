"""Training job: build cross-validated models from the raw tables, write two score files and report the top features."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe import schema
from riskframe.learning.boosting import Boosting
from riskframe.learning.cross_validation import (
    CrossValidator,
    FoldResult,
    fold_summary,
    mean_auc,
    top_features,
)
from riskframe.operators.blending import Blender
from riskframe.operators.columns import create_small_df
from riskframe.operators.folds import FOLD, FOLD_SEED, N_FOLDS, with_stratified_folds
from riskframe.plans.features import FeatureInputs, FeatureMatrix
from riskframe.plans.raw_tables import DEBUG_ROWS, limit_tables
from riskframe.plans.recipe import CLASSIC_CONFIG, FeatureConfig
from riskframe.plans.runs import build_fold_score_aggregates
from riskframe.plans.submissions import DEBUG_SUFFIX, write_score_files
from riskframe.plans.validation import check_columns, check_target
from riskframe.schema import APPLICANT_ID, TARGET
from riskframe.session import map_concurrently, run_concurrently
from riskframe.sources.csv_files import write_report
from riskframe.sources.folders import (
    is_write_complete,
    create_scratch_folder,
    write_parquet,
)
from riskframe.sources.journal import Journal
from riskframe.sources.tables import read_tables

log = logging.getLogger(__name__)

N_TOP_FEATURES = 30

# Maps each ablation variant to the history tables it excludes.
ABLATIONS = {
    "all": (),
    "no_pos_cash": (schema.POS_CASH,),
    "no_credit_card": (schema.CREDIT_CARD,),
    "no_bureau": (schema.BUREAU,),
    "no_previous": (schema.PREVIOUS,),
    "application_only": (
        schema.POS_CASH,
        schema.CREDIT_CARD,
        schema.BUREAU,
        schema.PREVIOUS,
    ),
}


@dataclass(frozen=True)
class Settings:
    """Settings that, together with the input data, determine the result of a run."""

    boosting: Boosting = field(default_factory=Boosting)
    recipe: FeatureConfig = CLASSIC_CONFIG
    n_folds: int = N_FOLDS
    fold_seed: int = FOLD_SEED
    narrow_types: bool = False
    debug: bool = False
    """Use only the first ``debug_rows`` rows of each table and add a debug suffix to the score file names."""
    debug_rows: int = DEBUG_ROWS


class Experiment:
    """A run's features and fold assignments, built lazily and persisted in the run's ``folder``.

    If the folder has output from a previous attempt, the experiment resumes from it. Once the features
    are saved, the inputs are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        folder: str | None = None,
        table_names: Sequence[str] = schema.FEATURE_TABLES,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.folder = folder or create_scratch_folder(spark, "experiment")
        self._data_dir = data_dir
        self._table_names = table_names

    @cached_property
    def inputs(self) -> FeatureInputs:
        """The validated input tables, with row limits and downcasting applied as configured."""
        csv_row_limit = self.settings.debug_rows if self.settings.debug else None
        tables = read_tables(
            self.spark, self._data_dir, self._table_names, csv_row_limit
        )
        check_columns(tables)
        if self.settings.debug:
            tables = limit_tables(tables, self.settings.debug_rows)
        check_target(tables[schema.TRAIN])
        return FeatureInputs.prepare(tables, self.settings.narrow_types)

    @cached_property
    def matrix(self) -> FeatureMatrix:
        """The persisted feature matrix."""
        folder = f"{self.folder}/features"
        if FeatureMatrix.is_stored(self.spark, folder):
            return FeatureMatrix.load(self.spark, folder)
        return FeatureMatrix.build(self.inputs, folder, self.settings.recipe)

    @property
    def features(self) -> list[str]:
        """The names of all features, in order."""
        return self.matrix.layout.features

    @cached_property
    def folds(self) -> DataFrame:
        """The persisted fold assignment of each training applicant."""
        path = f"{self.folder}/folds"
        train = self.matrix.train
        settings = self.settings
        if is_write_complete(self.spark, path):
            return self.spark.read.parquet(path)
        labels = train.select(APPLICANT_ID, TARGET)
        folds = with_stratified_folds(
            labels, APPLICANT_ID, TARGET, settings.n_folds, settings.fold_seed
        )
        return write_parquet(folds.select(APPLICANT_ID, FOLD), path)

    @cached_property
    def validator(self) -> CrossValidator:
        """The cross-validator for the training rows and their fold assignments."""
        return CrossValidator(
            self.matrix.train.join(self.folds, APPLICANT_ID),
            APPLICANT_ID,
            TARGET,
            self.settings.n_folds,
        )

    def cross_validate(self) -> list[FoldResult]:
        """Fit every fold's model on all features, with early stopping."""
        return self.validator.fit_all(self.features, self.settings.boosting)


@dataclass(frozen=True)
class TrainingOutcome:
    """The results of a completed training run."""

    predictions: DataFrame
    """One row per test applicant with each fold model's score, ``mean_blend`` and ``rank_blend``."""
    folds: list[FoldResult]
    mean_auc: float | None
    top_features: DataFrame


class TrainingRun:
    """One attempt of the training job. Each fold is saved on completion, so a later attempt can resume the run."""

    def __init__(self, experiment: Experiment) -> None:
        self._experiment = experiment
        self._spark = experiment.spark
        self._folds = range(experiment.settings.n_folds)
        self._journal = Journal(
            self._spark, f"{experiment.folder}/journal", asdict(experiment.settings)
        )

    def fit(self, folds: Iterable[int] | None = None) -> None:
        """Fit and save the given folds (all by default), skipping any that are already complete."""
        completed = self._journal.finished()
        pending = [
            fold
            for fold in (self._folds if folds is None else folds)
            if fold not in completed
        ]
        if pending:
            validator = self._experiment.validator
            map_concurrently(
                self._spark, lambda fold: self._fit_fold(validator, fold), pending
            )

    def results(self) -> list[FoldResult]:
        """Return the results of the completed folds, in fold order."""
        return [
            FoldResult.from_record(self._journal.read(fold))
            for fold in self._journal.finished()
        ]

    def test_scores(self) -> DataFrame:
        """Read the score, training ``attempt`` and fold metrics for each completed fold and test applicant."""
        return self._spark.read.parquet(
            *map(self._scores_path, self._journal.finished())
        )

    def finish(self, output: str) -> TrainingOutcome:
        """Blend fold scores and write the score files and reports. Raise ``RuntimeError`` if any fold is incomplete."""
        results = self.results()
        if len(results) < len(self._folds):
            raise RuntimeError(
                f"Only {len(results)} of {len(self._folds)} folds are finished"
            )
        blends = Blender(APPLICANT_ID, model=[FOLD]).blend(
            self.test_scores(), *build_fold_score_aggregates(len(results))
        )
        blends = blends.select(
            APPLICANT_ID,
            *(f"score_{fold}" for fold in self._folds),
            "mean_blend",
            "rank_blend",
        )
        top_features_df = top_features(self._spark, results[-1].model, N_TOP_FEATURES)
        suffix = DEBUG_SUFFIX if self._experiment.settings.debug else ""
        run_concurrently(
            self._spark,
            lambda: write_score_files(blends, output, suffix),
            lambda: write_report(
                fold_summary(self._spark, results), f"{output}/fold_aucs{suffix}"
            ),
            lambda: write_report(top_features_df, f"{output}/top_features{suffix}"),
        )
        log.info(
            "Held-out AUC by fold: %s; mean: %s",
            [result.auc for result in results],
            mean_auc(results),
        )
        log.info(
            "Most splits in the last fold's model: %s",
            {row.feature: row.n_splits for row in top_features_df.collect()},
        )
        return TrainingOutcome(blends, results, mean_auc(results), top_features_df)

    def _fit_fold(self, validator: CrossValidator, fold: int) -> None:
        experiment = self._experiment
        result = validator.fit_fold(
            fold, experiment.features, experiment.settings.boosting
        )
        scores = experiment.matrix.test.select(
            lit(fold).alias(FOLD),
            APPLICANT_ID,
            lit(self._journal.attempt).alias("attempt"),
            result.model.score().alias("score"),
            lit(result.n_held_out).cast("bigint").alias("n_held_out"),
            lit(result.auc).cast("double").alias("fold_auc"),
        )
        # Write the journal entry last, so an interrupted fold is refitted and its scores are overwritten.
        write_parquet(scores, self._scores_path(fold))
        self._journal.record(fold, result.to_record())
        log.info(
            "Fold %d: held-out AUC %s with %d trees",
            fold,
            result.auc,
            result.model.n_trees,
        )

    def _scores_path(self, fold: int) -> str:
        return f"{self._experiment.folder}/test_scores/{fold}"


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: Settings = Settings(),
    run_folder: str | None = None,
) -> TrainingOutcome:
    """Run the training job on the CSV files or Parquet tables in ``data_dir`` and write the score files to ``output``.

    Without a ``run_folder``, every call starts from scratch. With one, the features, folds and models are
    persisted there, and rerunning after an interruption skips completed work.
    """
    run = TrainingRun(Experiment(spark, data_dir, settings, run_folder))
    run.fit()
    return run.finish(output)


def ablate_histories(experiment: Experiment) -> DataFrame:
    """Cross-validate each variant in ``ABLATIONS`` on the same folds and report its AUC loss against the baseline."""
    layout = experiment.matrix.layout
    validator = experiment.validator.for_many_fits(
        layout.features, experiment.settings.boosting.random_state
    )
    variant_features = {
        variant: [
            name
            for name in layout.features
            if not any(name in layout.by_history[table] for table in excluded_tables)
        ]
        for variant, excluded_tables in ABLATIONS.items()
    }
    tasks = [(variant, fold) for variant in ABLATIONS for fold in validator.folds]
    task_results = map_concurrently(
        experiment.spark,
        lambda task: validator.fit_fold(
            task[1], variant_features[task[0]], experiment.settings.boosting
        ),
        tasks,
    )
    results: dict[str, list[FoldResult]] = {variant: [] for variant in ABLATIONS}
    for (variant, _), result in zip(tasks, task_results):
        results[variant].append(result)

    baseline_auc = mean_auc(results["all"])
    rows = (
        {
            "variant": variant,
            "n_features": len(variant_features[variant]),
            "fold_aucs": [result.auc for result in fold_results],
            "mean_auc": mean_auc(fold_results),
            "auc_loss": (
                None if baseline_auc is None else baseline_auc - mean_auc(fold_results)
            ),
        }
        for variant, fold_results in results.items()
    )
    report_schema = "variant string, n_features int, fold_aucs array<double>, mean_auc double, auc_loss double"
    return create_small_df(experiment.spark, rows, report_schema)
