"""Build the feature matrix: one numeric row per applicant, from the application and four history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskframe import schema
from riskframe.operators.columns import (
    nullify_columns,
    nan_to_null,
    numeric_columns,
    text_columns,
)
from riskframe.operators.encoding import Dictionaries
from riskframe.operators.joins import (
    cluster_by_key,
    semi_join,
    outer_join,
    star_join,
    suffix_duplicate_columns,
)
from riskframe.operators.narrowing import narrow
from riskframe.plans import bureau, histories
from riskframe.plans.recipe import CLASSIC_CONFIG, FeatureConfig
from riskframe.plans.validation import check_columns
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    DATA_SET,
    ROW_NO,
    TARGET,
    TEST,
    TRAIN,
    InputError,
)
from riskframe.session import map_concurrently, run_concurrently
from riskframe.sources.folders import (
    exists,
    read_json_record,
    write_parquet,
    write_json_record,
)

# History tables in feature order, each with the suffix that resolves column name collisions.
HISTORY_SUFFIXES = {
    schema.POS_CASH: "_pos_cash",
    schema.CREDIT_CARD: "_cc",
    schema.BUREAU: "_bureau",
    schema.PREVIOUS: "_prev_app",
}

# Saved in a table's folder once the table is written. Parquet readers skip files with a leading underscore.
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class FeatureInputs:
    """Validated input tables for feature engineering, with only numeric and string columns."""

    tables: Mapping[str, DataFrame]
    dropped: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """The columns of each table that fit no candidate type when downcasting. Dependent features are null."""

    @classmethod
    def prepare(
        cls, tables: Mapping[str, DataFrame], narrow_types: bool = False
    ) -> FeatureInputs:
        """Validate the tables and optionally downcast their types. The test applications may be omitted."""
        check_columns(tables)
        tables = {name: _normalise_column_types(df) for name, df in tables.items()}
        if TEST in tables:
            _check_features(
                tables[TEST],
                tables[TRAIN].drop(TARGET).columns,
                text_columns(tables[TRAIN]),
            )
        if not narrow_types:
            return cls(tables)
        narrowed = narrow(tables)
        return cls(narrowed.tables, narrowed.unfit)


@dataclass(frozen=True)
class FeatureLayout:
    """The feature names and their source tables."""

    application: list[str]
    categories: list[str]
    """The dictionary-encoded categorical application features."""
    blank: list[str]
    """The application features dropped when downcasting; they are null in every row."""
    by_history: dict[str, list[str]]
    fill: int | None

    @property
    def history(self) -> list[str]:
        """The feature names of all history tables, in order."""
        return [name for names in self.by_history.values() for name in names]

    @property
    def features(self) -> list[str]:
        """All feature names, in order."""
        return [*self.application, *self.history]


@dataclass(frozen=True)
class Featurizer:
    """Transforms applications into feature rows using fitted dictionaries and history summaries."""

    layout: FeatureLayout
    dictionaries: Dictionaries
    summaries: list[DataFrame]
    folder: str

    @classmethod
    def fit(
        cls, inputs: FeatureInputs, folder: str, config: FeatureConfig = CLASSIC_CONFIG
    ) -> Featurizer:
        """Fit the dictionaries, store them in ``folder`` and define the lazy history summaries. Test rows are not used."""
        train = inputs.tables[TRAIN]
        dictionaries, summaries = run_concurrently(
            train.sparkSession,
            lambda: Dictionaries.fit(
                {TRAIN: train}, ROW_NO, f"{folder}/dictionaries/{TRAIN}"
            ),
            lambda: _summarise_histories(inputs, f"{folder}/dictionaries", config),
        )

        application_cols = train.drop(ROW_NO, APPLICANT_ID, TARGET).columns
        summaries = suffix_duplicate_columns(
            [DATA_SET, TARGET, *application_cols],
            summaries,
            HISTORY_SUFFIXES.values(),
            APPLICANT_ID,
        )
        layout = FeatureLayout(
            application=application_cols,
            categories=text_columns(train),
            blank=sorted(
                {*inputs.dropped.get(TRAIN, ()), *inputs.dropped.get(TEST, ())}
            ),
            by_history={
                name: summary.columns[1:]
                for name, summary in zip(HISTORY_SUFFIXES, summaries)
            },
            fill=config.fill,
        )
        return cls(layout, dictionaries, summaries, folder)

    def save(self) -> Featurizer:
        """Save the summaries and layout alongside the dictionaries, so that scoring needs no raw tables."""
        history = write_parquet(
            cluster_by_key(outer_join(self.summaries, APPLICANT_ID), [APPLICANT_ID]),
            f"{self.folder}/history",
        )
        write_json_record(
            history.sparkSession,
            f"{self.folder}/history/{_LAYOUT_FILE}",
            vars(self.layout),
        )
        return replace(self, summaries=[history])

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`save` completed in ``folder``."""
        return exists(spark, f"{folder}/history/{_LAYOUT_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Featurizer:
        """Load a featurizer written by :meth:`save`."""
        layout = FeatureLayout(
            **read_json_record(spark, f"{folder}/history/{_LAYOUT_FILE}")
        )
        dictionaries = Dictionaries.load(spark, f"{folder}/dictionaries/{TRAIN}")
        return cls(
            layout, dictionaries, [spark.read.parquet(f"{folder}/history")], folder
        )

    def transform(self, applications: DataFrame) -> DataFrame:
        """Return one row per application: its ``data_set``, ID and ``target`` where present, then the features.

        An applicant who is absent from a history table gets nulls for its features, which distinguishes
        "no history" from the missing-value sentinel.
        """
        layout = self.layout
        df = _normalise_column_types(applications)
        _check_features(df, [APPLICANT_ID, *layout.application], layout.categories)
        passthrough_cols = [
            name for name in (DATA_SET, APPLICANT_ID, TARGET) if name in df.columns
        ]
        df = nullify_columns(
            df.select(*passthrough_cols, *layout.application), layout.blank
        )
        if layout.fill is None:
            df = nan_to_null(df)
        else:
            df = df.fillna(
                layout.fill,
                numeric_columns(df, exclude=[*passthrough_cols, *layout.blank]),
            )
        df = self.dictionaries.encode(df, TRAIN, [APPLICANT_ID], layout.categories)
        return star_join(df, self.summaries, APPLICANT_ID).select(
            *passthrough_cols, *layout.features
        )

    def restricted_to(self, applications: DataFrame) -> Featurizer:
        """Return a copy for a small batch, with the summaries filtered to its applicant IDs at scan time."""
        keys = applications.select(APPLICANT_ID)
        return replace(
            self, summaries=[semi_join(summary, keys) for summary in self.summaries]
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """The stored features, partitioned into ``data_set=train`` and ``data_set=test`` with the same schema."""

    rows: DataFrame
    layout: FeatureLayout

    @classmethod
    def build(
        cls, inputs: FeatureInputs, folder: str, config: FeatureConfig = CLASSIC_CONFIG
    ) -> FeatureMatrix:
        """Compute the features of the training and any test applicants, and store them with their dictionaries."""
        return cls.write(Featurizer.fit(inputs, folder, config), inputs)

    @classmethod
    def write(cls, featurizer: Featurizer, inputs: FeatureInputs) -> FeatureMatrix:
        """Write both partitions to the featurizer's folder in a single pass over the history tables."""
        features_df = featurizer.transform(histories.union_applications(inputs.tables))
        path = f"{featurizer.folder}/matrix"
        stored_df = write_parquet(features_df, path, DATA_SET).select(
            *features_df.columns
        )
        write_json_record(
            features_df.sparkSession, f"{path}/{_LAYOUT_FILE}", vars(featurizer.layout)
        )
        return cls(stored_df, featurizer.layout)

    @staticmethod
    def is_stored(spark: SparkSession, folder: str) -> bool:
        """Return whether a build completed in ``folder``."""
        return exists(spark, f"{folder}/matrix/{_LAYOUT_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureMatrix:
        """Load a feature matrix written by :meth:`build`."""
        layout = FeatureLayout(
            **read_json_record(spark, f"{folder}/matrix/{_LAYOUT_FILE}")
        )
        df = spark.read.parquet(f"{folder}/matrix").select(
            DATA_SET, APPLICANT_ID, TARGET, *layout.features
        )
        return cls(df, layout)

    @property
    def train(self) -> DataFrame:
        """The training applicants."""
        return self.rows.filter(f"{DATA_SET} = 'train'")

    @property
    def test(self) -> DataFrame:
        """The applicants to score."""
        return self.rows.filter(f"{DATA_SET} = 'test'")


def pack_history(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace the history features with one array of doubles, ``history``, for compact display."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in layout.history)
    return df.withColumn("history", expr(f"array({elements_sql})")).drop(
        *layout.history
    )


def _normalise_column_types(df: DataFrame) -> DataFrame:
    """Cast booleans to 0/1 and other non-numeric types, such as dates, to categorical strings."""
    casts = {
        column.name: col(column.name).cast(
            "int" if isinstance(column.dataType, BooleanType) else "string"
        )
        for column in df.schema
        if not isinstance(column.dataType, (NumericType, StringType))
    }
    return df.withColumns(casts) if casts else df


def _check_features(
    applications: DataFrame,
    required_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> None:
    """Raise ``InputError`` unless every required column exists and is string or numeric, as it was in training."""
    string_cols = text_columns(applications)
    numeric_cols = numeric_columns(applications)
    missing_cols = [
        f"{name} ({'text' if name in categorical_cols else 'number'})"
        for name in required_cols
        if name not in (string_cols if name in categorical_cols else numeric_cols)
    ]
    if missing_cols:
        raise InputError(
            f"The applications to score lack columns of {TRAIN}: {', '.join(missing_cols)}"
        )


def _summarise_histories(
    inputs: FeatureInputs, dictionary_folder: str, config: FeatureConfig
) -> list[DataFrame]:
    """Return one DataFrame per entry of ``HISTORY_SUFFIXES``, with the applicant ID followed by the features."""

    def summarise(table_name: str) -> DataFrame:
        df = inputs.tables[table_name]
        cols_to_nullify = set(inputs.dropped.get(table_name, ()))
        if table_name == schema.POS_CASH:
            summary = histories.build_pos_cash_rollup(df, config).of(df)
        elif table_name == schema.CREDIT_CARD:
            summary = histories.build_credit_card_rollup(df, config).of(df)
        elif table_name == BUREAU:
            path = f"{dictionary_folder}/{BUREAU_BALANCE}"
            balance = histories.encode_history(
                inputs.tables[BUREAU_BALANCE], BUREAU_BALANCE, path, keep=["status"]
            )
            summary = bureau.build_bureau_features(
                df, bureau.aggregate_credit_balances(balance, config), config
            )
            cols_to_nullify = bureau.get_dependent_features(cols_to_nullify) | set(
                inputs.dropped.get(BUREAU_BALANCE, ())
            )
        else:
            summary = histories.summarise_previous(
                df, f"{dictionary_folder}/{table_name}", config
            )
        return nullify_columns(summary, cols_to_nullify)

    return map_concurrently(
        inputs.tables[TRAIN].sparkSession, summarise, HISTORY_SUFFIXES
    )
