"""End-to-end tests for the training, scoring and tuning jobs, using held-out accuracy and brute-force results."""

import inspect
import logging
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskframe import schema
from riskframe.cli import get_builtin_queries
from riskframe.plans.raw_tables import write_tables
from riskframe.plans.training import Settings, train_and_predict
from riskframe.plans.tuning import Budget, tune
from riskframe.queries import features
from riskframe.sources.folders import write_parquet
from riskframe.sources.tables import read_table, read_tables


def test_queries_default_to_full_training_and_search_budgets():
    signatures = map(inspect.signature, get_builtin_queries().values())
    defaults = [
        parameter.default
        for signature in signatures
        for parameter in signature.parameters.values()
    ]
    settings = [
        (cfg.boosting.n_trees, cfg.boosting.patience, cfg.debug)
        for cfg in defaults
        if isinstance(cfg, Settings)
    ]
    assert settings == [(3500, 150, False)] * 15
    assert [
        (budget.n_trials, budget.n_random)
        for budget in defaults
        if isinstance(budget, Budget)
    ] == [(100, 30)] * 2


def test_invalid_target_fails_before_writing_output(spark, tiny_dir, tmp_path):
    tables = read_tables(spark, tiny_dir, schema.FEATURE_TABLES)
    write_tables(
        tables | {schema.TRAIN: tables[schema.TRAIN].withColumn("target", lit(2))},
        str(tmp_path),
    )
    for job in (train_and_predict, tune):
        with pytest.raises(schema.InputError, match="must be 0 or 1"):
            job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
