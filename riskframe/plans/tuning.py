"""Hyperparameter tuning job: cross-validate parameter sets from the raw tables, log the trials and refit the best."""

from __future__ import annotations

import logging
from bisect import insort
from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from riskframe.learning.boosting import Booster
from riskframe.learning.cross_validation import CrossValidator, weighted_auc
from riskframe.learning.search import SEARCH_SPACE, suggest_parameters
from riskframe.operators.columns import create_small_df
from riskframe.plans.scoring import Scorer
from riskframe.plans.training import Experiment, Settings
from riskframe.schema import TRAINING_TABLES
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import write_report
from riskframe.sources.journal import Journal

log = logging.getLogger(__name__)

RESULTS_FILE = f"{Booster.__name__}_cv_results"
MAX_CONCURRENT_TRIALS = 3

_LOG_COLUMNS = ", ".join(
    [
        "trial_no int, attempt int",
        *(
            f"{name} {'int' if bounds.scale == 'integer' else 'double'}"
            for name, bounds in SEARCH_SPACE.items()
        ),
        "fold_rows array<bigint>, fold_aucs array<double>, score double, best_score double, is_best boolean",
    ]
)


@dataclass(frozen=True)
class Budget:
    """The total number of trials, and the number of initial random trials before past scores guide the search."""

    n_trials: int = 100
    n_random: int = 30
    seed: int = 2018


@dataclass(frozen=True)
class Trial:
    """One cross-validated parameter set. ``score`` is the mean AUC weighted by fold size, or ``None`` if undefined."""

    trial_no: int
    attempt: int
    parameters: dict[str, float]
    fold_rows: list[int]
    fold_aucs: list[float | None]
    score: float | None


class ParameterSearch:
    """One attempt of a hyperparameter search. Each trial is saved on completion, so a later attempt can resume."""

    def __init__(
        self, experiment: Experiment, output: str, budget: Budget = Budget()
    ) -> None:
        self._experiment = experiment
        self._output = output
        self._budget = budget
        self._saving = Lock()
        # Exclude n_trials from the journal settings so that a completed search can be extended.
        settings = asdict(experiment.settings) | {
            "n_random": budget.n_random,
            "seed": budget.seed,
        }
        self._journal = Journal(
            experiment.spark, f"{experiment.folder}/journal", settings
        )
        self.run_id = self._journal.run_id
        self.trials = [
            Trial(**self._journal.read(trial_no))
            for trial_no in self._journal.finished()
        ]
        log.info(
            "Search %s starts with %d finished trials", self.run_id, len(self.trials)
        )

    def run(self, max_trial_no: int | None = None) -> None:
        """Run the pending trials in the budget, stopping after ``max_trial_no`` if given.

        Random trials are independent and run concurrently. Each guided trial waits for all earlier trials.
        """
        last_trial_no = (
            self._budget.n_trials
            if max_trial_no is None
            else min(max_trial_no, self._budget.n_trials)
        )
        pending = sorted(
            set(range(1, last_trial_no + 1)) - {trial.trial_no for trial in self.trials}
        )
        if not pending:
            # A previous attempt may have been interrupted between saving the last trial and exporting it.
            self._export()
            return
        experiment = self._experiment
        validator = experiment.validator.for_many_fits(
            experiment.features, experiment.settings.boosting.random_state
        )
        run_trial = partial(self._run_trial, validator)
        random_trials = [
            trial_no for trial_no in pending if trial_no <= self._budget.n_random
        ]
        map_concurrently(
            experiment.spark, run_trial, random_trials, MAX_CONCURRENT_TRIALS
        )
        for trial_no in pending[len(random_trials) :]:
            run_trial(trial_no)

    def best(self) -> Trial | None:
        """Return the highest-scoring trial (the earliest on ties), or ``None`` if no trial has a score."""
        scored_trials = (trial for trial in self.trials if trial.score is not None)
        return max(scored_trials, key=lambda trial: trial.score, default=None)

    def refit(self) -> Scorer | None:
        """Refit the best trial on all training rows and save a scorer in the output folder, or load it if it exists."""
        best_trial = self.best()
        experiment = self._experiment
        if best_trial is None:
            return None
        folder = f"{self._output}/model_{self.run_id}_trial_{best_trial.trial_no}"
        log.info("The model of the best trial is kept in %s", folder)
        if Scorer.is_saved(experiment.spark, folder):
            return Scorer.load(experiment.spark, folder)
        boosting = experiment.settings.boosting.with_trial(best_trial.parameters)
        model = experiment.validator.refit(experiment.features, boosting)
        return Scorer.of_model(experiment, model, folder, self.run_id)

    def results(self) -> DataFrame:
        """Return one row per trial, with the running best score."""
        best_trial, best_score = self.best(), None
        rows: list[dict[str, Any]] = []
        for trial in self.trials:
            best_score = max(
                (score for score in (best_score, trial.score) if score is not None),
                default=None,
            )
            rows.append(
                asdict(trial)
                | trial.parameters
                | {"best_score": best_score, "is_best": trial is best_trial}
            )
        return create_small_df(self._experiment.spark, rows, _LOG_COLUMNS)

    def _run_trial(self, validator: CrossValidator, trial_no: int) -> None:
        experiment = self._experiment
        with self._saving:
            completed = {
                trial.trial_no: (trial.parameters, trial.score) for trial in self.trials
            }
        history = [
            completed.get(prior_trial_no, ({}, None))
            for prior_trial_no in range(1, trial_no)
        ]
        parameters = suggest_parameters(
            SEARCH_SPACE, history, self._budget.n_random, self._budget.seed
        )
        boosting = experiment.settings.boosting.with_trial(parameters)
        fold_results = validator.fit_all(
            experiment.features, boosting, early_stopping=False
        )
        trial = Trial(
            trial_no=trial_no,
            attempt=self._journal.attempt,
            parameters=parameters,
            fold_rows=[result.n_held_out for result in fold_results],
            fold_aucs=[result.auc for result in fold_results],
            score=weighted_auc(fold_results),
        )
        with self._saving:
            self._journal.record(trial_no, asdict(trial))
            insort(self.trials, trial, key=lambda t: t.trial_no)
            self._export()

    def _export(self) -> None:
        results = self.results().withColumns(
            {name: to_json(name) for name in ("fold_rows", "fold_aucs")}
        )
        write_report(results, f"{self._output}/{RESULTS_FILE}")
        best_trial = self.best()
        if best_trial is None:
            log.info("Trials: %d; none has an AUC", len(self.trials))
        else:
            log.info(
                "Trials: %d; best AUC: %.4f; best parameters: %s",
                len(self.trials),
                best_trial.score,
                best_trial.parameters,
            )


def tune(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: Settings = Settings(),
    budget: Budget = Budget(),
    run_folder: str | None = None,
) -> ParameterSearch:
    """Tune hyperparameters on the CSV files or Parquet tables in ``data_dir`` and refit the best trial.

    All trials use the same folds and no early stopping. The trial log and refitted model are saved under ``output``.
    With a ``run_folder``, trials are persisted there, and rerunning after an interruption skips completed work.
    """
    search = ParameterSearch(
        Experiment(spark, data_dir, settings, run_folder, TRAINING_TABLES),
        output,
        budget,
    )
    search.run()
    search.refit()
    return search
