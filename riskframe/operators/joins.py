"""Skew-tolerant joins to tables that have one row per join key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType

from riskframe.operators.columns import columns_of_type, text_columns
from riskframe.operators.slicing import PROBES_PER_SLICE, sample_for_skew
from riskframe.session import get_broadcast_threshold
from riskframe.sources.folders import checkpoint

_BYTES_PER_FIELD = 16
# A batch with more keys than this touches nearly all of a table, so predicate pushdown is not worthwhile.
_MAX_PUSHED_KEYS = 4096
_MAX_PUSHED_RANGES = 64


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the hash table memory used by a row of numbers, strings and numeric arrays, erring on the high side."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    size_exprs += [f"coalesce(octet_length(`{name}`), 0)" for name in text_columns(df)]
    size_exprs += [
        f"coalesce(array_size(`{name}`), 0) * {_BYTES_PER_FIELD}L"
        for name in columns_of_type(df, ArrayType)
    ]
    return expr(" + ".join(size_exprs))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``; unmatched rows get nulls.

    The lookup table is materialized once, then broadcast if it is small enough and salted otherwise.
    ``id_cols`` distinguish rows that share a join key.
    """
    return _join_materialized(df, checkpoint(lookup_df), on, id_cols)


def _join_materialized(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    size_bytes = lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(on), "left")
    return salted_join(df, lookup_df, on, id_cols, find_skewed_keys(df, on, id_cols))


def semi_join(
    df: DataFrame, keys_df: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, a table of key columns that may contain duplicates.

    A small key set is broadcast, so filtering a large table by a small batch needs no shuffle.
    Key ranges are also pushed down to the scan, which skips most of a table clustered by the first key column.
    """
    keys_df = checkpoint(keys_df.distinct())
    return (
        _with_match_flag(df.filter(_key_range_predicate(keys_df)), keys_df, id_cols)
        .filter("_matched")
        .select(*df.columns)
    )


def cluster_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort a table for writing so that each file and page holds a narrow key range."""
    return df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)


def _key_range_predicate(keys_df: DataFrame) -> str:
    """Build a range predicate covering all values of an integer first column, excluding the largest gaps."""
    name = keys_df.columns[0]
    if not isinstance(keys_df.schema[0].dataType, IntegralType):
        return "true"
    values = sorted(
        keys_df.select(name)
        .dropna()
        .limit(_MAX_PUSHED_KEYS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if not 0 < len(values) <= _MAX_PUSHED_KEYS:
        return "true" if values else "false"
    splits = sorted(
        nlargest(
            _MAX_PUSHED_RANGES - 1,
            range(1, len(values)),
            key=lambda i: values[i] - values[i - 1],
        )
    )
    ranges = zip([0, *splits], [*splits, len(values)])
    return " OR ".join(
        f"`{name}` >= {values[start]}L AND `{name}` <= {values[end - 1]}L"
        for start, end in ranges
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return (
        _with_match_flag(df, checkpoint(keys_df.distinct()), id_cols)
        .filter("_matched IS NULL")
        .select(*df.columns)
    )


def _with_match_flag(
    df: DataFrame, keys_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    return _join_materialized(
        df,
        keys_df.withColumn("_matched", lit(True)),
        keys_df.columns,
        [*keys_df.columns, *id_cols],
    )


def find_skewed_keys(
    df: DataFrame, on: Sequence[str], id_cols: Sequence[str]
) -> DataFrame | None:
    """Return the keys with too many rows for one task, or ``None`` if there are none.

    Each key is returned as a fixed-size hash along with its number of salt buckets. Null
    counts as a key. The result is smaller than the sample it is derived from.
    """
    sample_df = sample_for_skew(df, id_cols, xxhash64(*on).alias("_key_hash"))
    if sample_df is None:
        return None
    skewed_keys_df = (
        sample_df.groupBy("_key_hash")
        .agg(expr(f"int(ceil(count(*) / {PROBES_PER_SLICE})) AS _n_salts"))
        .filter("_n_salts > 1")
    )
    # Collect to the driver so both sides of the join see the same keys, even if a task is retried.
    arrow_table = skewed_keys_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, skewed_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    id_cols: Sequence[str],
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Perform a left sort-merge join, salting skewed keys and replicating their lookup rows for each salt."""
    # The merge hints stop Spark from broadcasting, based on its own estimate, a table measured as too large.
    if skewed_keys_df is None:
        return df.join(lookup_df.hint("merge"), list(on), "left")

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        key_hash = xxhash64(
            *(col(name).try_cast(df.schema[name].dataType) for name in on)
        )
        joined_df = input_df.join(
            broadcast(skewed_keys_df), key_hash == col("_key_hash"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_n_salts")

    n_salts = coalesce("_n_salts", lit(1))
    salted_df = with_salt(df, pmod(F.hash(*id_cols), n_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], "left").drop(
        "_salt"
    )


def suffix_duplicate_columns(
    existing_cols: Iterable[str],
    summaries: Iterable[DataFrame],
    suffixes: Iterable[str],
    key: str,
) -> list[DataFrame]:
    """Append each table's suffix to its conflicting non-key column names so the summaries can be joined.

    Order matters: earlier tables keep their column names.
    """
    used_names = {name.lower() for name in existing_cols}
    renamed_dfs = []
    for summary_df, suffix in zip(summaries, suffixes, strict=True):
        names = []
        for name in summary_df.columns:
            while name != key and name.lower() in used_names:
                name += suffix
            used_names.add(name.lower())
            names.append(name)
        renamed_dfs.append(summary_df.toDF(*names))
    return renamed_dfs


def star_join(
    entities_df: DataFrame, summaries: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join tables that each have one row per key. There is no skew, and all joins share one partitioning."""
    for summary_df in summaries:
        entities_df = entities_df.join(summary_df, key, "left")
    return entities_df


def outer_join(summaries: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join tables that each have one row per key.

    Uses a union and an aggregation to shuffle once; chained full outer joins would shuffle at every join.
    """
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return union_df.groupBy(key).agg(
        *(expr(f"max(`{name}`) AS `{name}`") for name in union_df.drop(key).columns)
    )
