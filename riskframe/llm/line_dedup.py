"""Remove lines shared by many documents, such as menus and licences, using only built-in Spark functions.

Line hash counts are stored as levelled, sorted runs, as in an LSM tree. Each new batch is sort-merge anti-joined
against the runs to exclude lines already known to be common, and the remaining counts are written as a new
run. All runs use the same bucketing, so only the batch is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from riskframe.llm.columns import (
    WHITE_SPACE,
    fingerprint,
    let,
    lower_ascii,
    row_key,
    text,
)
from riskframe.llm.runtime import save, hint_shuffle_hash
from riskframe.operators.columns import create_small_df
from riskframe.sources.folders import (
    list_names,
    qualify_path,
    read_json_record,
    temporary_folder,
    write_json_record,
)

MIN_DOCS = 10

_RUN_SCHEMA = "line_hash binary, n_docs long"


class LineCountStore:
    """Persists each line's document frequency in ``folder`` across batches and sessions.

    A line is common once it appears in at least ``min_docs`` documents. When a level reaches ``runs_per_level``
    runs, they are compacted into one run at the next level. A versioned manifest lists the active runs and is
    written last, so an interrupted batch does not affect the committed state. Runs not listed in the latest
    manifest are safe to delete. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = MIN_DOCS,
        runs_per_level: int = 2,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("A level needs room for two runs")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.min_docs = min_docs
        self.runs_per_level = runs_per_level
        manifests = [
            name
            for name in list_names(spark, f"{self.folder}/manifests")
            if name.endswith(".json")
        ]
        state = (
            read_json_record(spark, f"{self.folder}/manifests/{manifests[-1]}")
            if manifests
            else {}
        )
        if state.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"{folder} stops counting at {state['min_docs']} documents, not at {min_docs}"
            )
        self.n_buckets: int = state.get("n_buckets") or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.batches: list[str] = state.get("batches", [])
        self.levels: list[list[str]] = state.get("levels", [])

    def add(self, hashed_df: DataFrame, batch_id: str) -> None:
        """Add counts for a batch of :func:`hash_lines` rows. Raise ``ValueError`` if it was already committed."""
        if batch_id in self.batches:
            raise ValueError(f"The batch {batch_id!r} was counted before")
        counts = (
            hashed_df.select(explode("distinct_hashes").alias("line_hash"))
            .groupBy("line_hash")
            .agg(count("*").alias("n_docs"))
        )
        for run in self._runs():
            common_hashes = self._read(run).filter(col("n_docs") >= self.min_docs)
            counts = counts.join(common_hashes.hint("merge"), "line_hash", "left_anti")

        levels, pending_runs = [], [self._write(counts)]
        for runs in self.levels:
            runs, pending_runs = runs + pending_runs, []
            if len(runs) >= self.runs_per_level:
                runs, pending_runs = [], [self._write(self._merge(runs))]
            levels.append(runs)
        self._commit(
            [*self.batches, batch_id],
            [*levels, pending_runs] if pending_runs else levels,
        )

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every line found in at least ``min_docs`` documents across all batches."""
        return (
            self._merge(self._runs())
            .filter(col("n_docs") >= self.min_docs)
            .select("line_hash")
        )

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merge(self, runs: Sequence[str]) -> DataFrame:
        # Avoid a union: Spark 4.1 may rely on its bucketing to skip the shuffle, then use a non-bucketed scan.
        def merge_counts(older: DataFrame, newer: DataFrame) -> DataFrame:
            joined_df = older.join(
                newer.toDF("line_hash", "n_newer").hint("merge"), "line_hash", "full"
            )
            return joined_df.select(
                "line_hash",
                (zeroifnull("n_docs") + zeroifnull("n_newer")).alias("n_docs"),
            )

        return (
            reduce(merge_counts, map(self._read, runs))
            if runs
            else create_small_df(self.spark, [], _RUN_SCHEMA)
        )

    def _commit(self, batches: list[str], levels: list[list[str]]) -> None:
        state = {
            "min_docs": self.min_docs,
            "n_buckets": self.n_buckets,
            "batches": batches,
            "levels": levels,
        }
        write_json_record(
            self.spark, f"{self.folder}/manifests/{len(batches):010d}.json", state
        )
        self.batches, self.levels = batches, levels

    def _write(self, counts: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        writer = counts.repartition(self.n_buckets, "line_hash").write.bucketBy(
            self.n_buckets, "line_hash"
        )
        with self._table_name() as table:
            writer.sortBy("line_hash").saveAsTable(
                table, format="parquet", path=f"{self.folder}/{run}"
            )
        return run

    def _read(self, run: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS"
        with self._table_name() as table:
            statement = f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION :path"
            self.spark.sql(statement, {"path": f"{self.folder}/{run}"})
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing through its catalog. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = 1, n_batches: int = 4
) -> DataFrame:
    """Remove all occurrences of lines whose normalized form appears in at least ``min_docs`` documents.

    The corpus is added to a new store in ``n_batches`` batches, which does not affect the result. Duplicate
    rows count as separate documents. Returns the output of :func:`drop_common_lines`.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "line-runs") as temp_dir:
        hashed_df = save(hash_lines(docs, min_length), temp_dir)
        store = LineCountStore(spark, temp_dir, min_docs)
        for batch_idx in range(n_batches):
            store.add(
                hashed_df.filter(pmod(F.hash("key"), lit(n_batches)) == batch_idx),
                f"part-{batch_idx}",
            )
        return drop_common_lines(docs, hashed_df, store)


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return each row's ``key``, its ``line_hashes`` in line order, and their ``distinct_hashes``.

    Text is split on ``\\n``; a null or empty text is one empty line. Lines are trimmed and ASCII-lowercased
    before hashing. Lines shorter than ``min_length`` after trimming get a null hash and are never dropped.
    """

    def hash_line(line: Column) -> Column:
        stripped = btrim(line, lit(WHITE_SPACE))
        return let(
            stripped,
            lambda key: when(length(key) >= min_length, fingerprint(lower_ascii(key))),
        )

    def dedup_sorted(sorted_hashes: Column) -> Column:
        # ``array_distinct`` would compare every pair of binary values.
        return F.filter(
            sorted_hashes, lambda x, i: ~x.eqNullSafe(get(sorted_hashes, i - 1))
        )

    hashed_df = docs.select(
        row_key(), transform(split(text(), "\n"), hash_line).alias("line_hashes")
    )
    return hashed_df.withColumn(
        "distinct_hashes", let(sort_array("line_hashes"), dedup_sorted)
    )


def drop_common_lines(
    docs: DataFrame, hashed_df: DataFrame, store: LineCountStore
) -> DataFrame:
    """Remove the lines that ``store`` reports as common, given the :func:`hash_lines` output for ``docs``.

    Returns ``document`` (the input row as a struct, with the remaining lines as its text), ``n_lines`` and
    ``n_dropped``. Texts with no dropped lines are unchanged, including nulls.
    """
    with temporary_folder(docs.sparkSession, "common-lines") as temp_dir:
        # Materialize as a plain table so adaptive execution can split partitions skewed by very common lines.
        common_hashes = save(store.common_lines(), temp_dir)
        retained_df = save(
            hashed_df.select(
                "key", posexplode("line_hashes").alias("line_no", "line_hash")
            )
            .join(common_hashes.hint("merge"), "line_hash", "left_anti")
            .groupBy("key")
            .agg(sort_array(collect_set("line_no")).alias("kept"))
        )
    joined_df = docs.select(row_key(), struct("*").alias("document")).join(
        hint_shuffle_hash(retained_df), "key", "left"
    )
    original_text = col("document.text").cast("string")
    lines = split(coalesce(original_text, lit("")), "\n")
    retained_indices = coalesce("kept", array())

    def rebuild_text(line_array: Column) -> Column:
        n_dropped = size(line_array) - size(retained_indices)
        cleaned_text = array_join(
            transform(retained_indices, lambda line_no: get(line_array, line_no)), "\n"
        )
        return struct(
            when(n_dropped > 0, cleaned_text).otherwise(original_text).alias("text"),
            size(line_array).cast("long").alias("n_lines"),
            n_dropped.cast("long").alias("n_dropped"),
        )

    return joined_df.select("document", let(lines, rebuild_text).alias("new")).select(
        col("document").withField("text", col("new.text")).alias("document"),
        "new.n_lines",
        "new.n_dropped",
    )
