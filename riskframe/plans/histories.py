"""Per-applicant aggregates of the lender's own records: loans, cards, previous applications and payments."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, lit

from riskframe import schema
from riskframe.operators.columns import numeric_columns, text_columns, union_all
from riskframe.operators.encoding import Dictionaries
from riskframe.operators.joins import lookup_join
from riskframe.operators.rollup import N_ROWS, Rollup
from riskframe.plans.recipe import CLASSIC_CONFIG, FeatureConfig
from riskframe.schema import APPLICANT_ID, DATA_SET, LOAN_ID, PREVIOUS, ROW_NO, TARGET

_IDS = (ROW_NO, APPLICANT_ID, LOAN_ID)

COVERAGE_FLAG_COLUMNS = {
    schema.POS_CASH: "has_pos_cash",
    schema.CREDIT_CARD: "has_card",
    schema.BUREAU: "has_bureau",
    schema.PREVIOUS: "has_previous",
}


@dataclass(frozen=True)
class BalanceRollup(Rollup):
    """Aggregates monthly balances into means, followed by the ``statistics`` of each categorical column in order."""

    statistics: Sequence[str] = ("count", "nunique")

    def finish(self, partials: DataFrame) -> DataFrame:
        """Finalize merged partial aggregates into one feature row per applicant."""
        # Null counts as a category value, so each categorical column's count equals the row count.
        category_exprs = (
            (
                f"{N_ROWS} AS `{name}_count`"
                if statistic == "count"
                else f"`{name}_nunique`"
            )
            for name in self.categories
            for statistic in self.statistics
        )
        mean_exprs = (f"`{name}`" for name in self.means)
        return (
            super()
            .finish(partials)
            .selectExpr(self.key, *mean_exprs, *category_exprs, *self.maxima)
        )


def build_pos_cash_rollup(
    balances: DataFrame, config: FeatureConfig = CLASSIC_CONFIG
) -> BalanceRollup:
    """Build the rollup for point-of-sale and cash loan balances from their schema."""
    return BalanceRollup(
        APPLICANT_ID,
        numeric_columns(balances, _IDS),
        categories=text_columns(balances),
        fill=config.fill,
    )


def build_credit_card_rollup(
    balances: DataFrame,
    config: FeatureConfig = CLASSIC_CONFIG,
    maxima: Sequence[str] = (),
) -> BalanceRollup:
    """Build the rollup for credit card balances from their schema."""
    return BalanceRollup(
        APPLICANT_ID,
        numeric_columns(balances, (*_IDS, *maxima)),
        maxima=maxima,
        categories=text_columns(balances),
        fill=config.fill,
        statistics=("nunique", "count"),
    )


def encode_history(
    df: DataFrame, table_name: str, path: str, keep: Collection[str] = ()
) -> DataFrame:
    """Dictionary-encode all string columns except those in ``keep``, storing the dictionaries at ``path``."""
    categorical_cols = text_columns(df, exclude=keep)
    if not categorical_cols:
        return df
    dictionaries = Dictionaries.fit({table_name: df.drop(*keep)}, ROW_NO, path)
    return dictionaries.encode(df, table_name, [ROW_NO], categorical_cols)


def summarise_previous(
    previous_df: DataFrame, dictionary_path: str, config: FeatureConfig = CLASSIC_CONFIG
) -> DataFrame:
    """Average previous applications per applicant, aggregating categorical columns as set by ``config.average_codes``."""
    if config.average_codes:
        previous_df = encode_history(previous_df, PREVIOUS, dictionary_path)
    return _aggregate_means_and_distinct_counts(
        previous_df, numeric_columns(previous_df, _IDS), config
    )


def summarise_installments(
    payments: DataFrame, config: FeatureConfig = CLASSIC_CONFIG
) -> DataFrame:
    """Compute ``n_payments`` and the mean of each numeric payment column per applicant."""
    rollup = Rollup(APPLICANT_ID, numeric_columns(payments, _IDS), fill=config.fill)
    return rollup.of(payments).withColumnRenamed(N_ROWS, "n_payments")


def with_category_statistics(balances: DataFrame) -> DataFrame:
    """Add the applicant's ``<category>_count`` and ``<category>_nunique`` to each row; null if the applicant ID is null."""
    statistics = BalanceRollup(APPLICANT_ID, categories=text_columns(balances)).of(
        balances
    )
    return lookup_join(balances, statistics, [APPLICANT_ID], [ROW_NO])


def with_category_distinct_counts(df: DataFrame) -> DataFrame:
    """Replace each categorical column with ``nunique_<category>``, the applicant's count of distinct non-null values."""
    counts_df = _aggregate_means_and_distinct_counts(df, (), CLASSIC_CONFIG)
    base_df = df.drop(*text_columns(df))
    return lookup_join(base_df, counts_df, [APPLICANT_ID], [ROW_NO]).select(
        *base_df.columns, *counts_df.drop(APPLICANT_ID).columns
    )


def _aggregate_means_and_distinct_counts(
    df: DataFrame, mean_cols: Sequence[str], config: FeatureConfig
) -> DataFrame:
    categorical_cols = text_columns(df)
    summary = Rollup(
        APPLICANT_ID,
        mean_cols,
        categories=categorical_cols,
        fill=config.fill,
        null_is_category=False,
    ).of(df)
    return summary.drop(N_ROWS).withColumnsRenamed(
        {f"{name}_nunique": f"nunique_{name}" for name in categorical_cols}
    )


def union_applications(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the training and any test applications, recording each row's source in ``data_set``."""
    train = tables[schema.TRAIN].selectExpr(f"'train' AS {DATA_SET}", "*")
    if schema.TEST not in tables:
        return train
    test = tables[schema.TEST].withColumns({DATA_SET: lit("test"), TARGET: lit(None)})
    return train.unionByName(test.select(*train.columns))


def with_coverage_flags(
    applicants: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the ``COVERAGE_FLAG_COLUMNS``, which show whether the applicant appears in each of the four history tables."""
    flags = list(COVERAGE_FLAG_COLUMNS.values())
    presence_df = union_all(
        tables[name].selectExpr(
            APPLICANT_ID, *(f"{flag == table_flag} AS {flag}" for flag in flags)
        )
        for name, table_flag in COVERAGE_FLAG_COLUMNS.items()
    )
    coverage_df = presence_df.groupBy(APPLICANT_ID).agg(
        *(bool_or(flag).alias(flag) for flag in flags)
    )
    return applicants.join(coverage_df, APPLICANT_ID, "left").fillna(False, flags)


def summarise_history_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the applicant count, default count and default rate per data set and combination of coverage flags."""
    return (
        with_coverage_flags(union_applications(tables), tables)
        .groupBy(DATA_SET, *COVERAGE_FLAG_COLUMNS.values())
        .agg(
            count("*").alias("n_applicants"),
            F.sum(TARGET).alias("n_defaults"),
            avg(TARGET).alias("default_rate"),
        )
    )
