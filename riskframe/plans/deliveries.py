"""Ingest new credit bureau reports, upsert them and incrementally refresh the affected features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.plans.bureau import aggregate_credit_balances, build_bureau_features
from riskframe.plans.recipe import CLASSIC_CONFIG, FeatureConfig
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU_DELIVERY_FIELDS,
    CREDIT_ID,
    ROW_NO,
    InputError,
)
from riskframe.session import run_concurrently
from riskframe.sources.csv_lines import ERROR_STATUSES, OK, SKIPPED, validate_lines
from riskframe.sources.folders import (
    checkpoint,
    exists,
    read_json_record,
    write_json_record,
)
from riskframe.sources.stored_tables import (
    AppendOnlyTable,
    KeyedTable,
    check_batch_name,
)

INITIAL = "initial"
_FIELDS = list(BUREAU_DELIVERY_FIELDS)


class DeliveryIngestionStore:
    """Stores deliveries as typed ``reports``, a ``quarantine`` of invalid lines, and per-file statistics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.reports = AppendOnlyTable(spark, f"{folder}/reports")
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self._tallies = AppendOnlyTable(spark, f"{folder}/tallies")
        self._fingerprints = f"{folder}/fingerprints"

    def accept(self, lines: DataFrame, batch: str | None = None) -> str:
        """:meth:`ingest` a delivery and return its batch name, which defaults to a fingerprint of its content.

        Replaying the same lines under the same name is allowed. Reusing a name for other lines raises ``InputError``.
        """
        spark = lines.sparkSession
        line_hash = xxhash64(ROW_NO, "file_name", "line_text").cast("decimal(28, 0)")
        n_lines, checksum = lines.agg(count("*"), zeroifnull(F.sum(line_hash))).first()
        fingerprint = f"{n_lines}-lines-{int(checksum) % 2**64:016x}"
        batch = check_batch_name(batch or fingerprint)
        path = f"{self._fingerprints}/{batch}.json"
        if batch == INITIAL or (
            exists(spark, path) and read_json_record(spark, path) != fingerprint
        ):
            raise InputError(
                f"The batch name {batch!r} stands for other rows; give these lines a name of their own"
            )
        if not exists(spark, path):
            write_json_record(spark, path, fingerprint)
        self.ingest(lines, batch)
        return batch

    def ingest(self, lines: DataFrame, batch: str) -> None:
        """Parse and store lines. Like a streaming batch ID, ``batch`` must always identify the same lines.

        Retrying an interrupted batch writes only the missing output.
        """
        validated_df = validate_lines(lines, BUREAU_DELIVERY_FIELDS, CREDIT_ID)
        is_invalid = col("verdict").isin(*ERROR_STATUSES)
        # Persist so lines are parsed once for all three tables. Raw text is cached only for invalid lines.
        validated_df = validated_df.withColumn(
            "line_text", when(is_invalid, col("line_text"))
        ).persist()
        file_stats = validated_df.groupBy("file_name").agg(
            expr("count(*) AS n_lines"),
            *(
                expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in (SKIPPED, OK, *ERROR_STATUSES)
            ),
            expr("coalesce(sum(amt_credit_sum), 0) AS total_credit"),
        )
        try:
            self.reports.append(
                validated_df.filter(col("verdict") == OK).select(
                    ROW_NO, "file_name", *_FIELDS
                ),
                batch,
            )
            run_concurrently(
                lines.sparkSession,
                lambda: self.quarantine.append(
                    validated_df.filter(is_invalid).drop(*_FIELDS), batch
                ),
                lambda: self._tallies.append(file_stats, batch),
            )
        finally:
            validated_df.unpersist()

    def verdicts(self) -> DataFrame:
        """Return every stored line with its validation status; the fields of invalid lines are null."""
        valid_df = self.reports.read().select(
            ROW_NO, "file_name", lit(OK).alias("verdict"), *_FIELDS
        )
        return valid_df.unionByName(
            self.quarantine.read().drop("line_text"), allowMissingColumns=True
        )

    def tally(self) -> DataFrame:
        """Return each file's line counts by validation status and total credit in valid lines, across all batches."""
        file_stats = self._tallies.read()
        return file_stats.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in file_stats.columns[1:])
        )


class CreditStore:
    """Stores the latest reported state of each credit.

    ``origin`` is ``kept`` for a credit from the initial load with no reports, ``updated`` for one with a
    report and ``inserted`` for a credit that first appeared in a report.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.inbox = DeliveryIngestionStore(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/credits", [CREDIT_ID])

    def load(self, credits: DataFrame) -> None:
        """Run the initial load of credits. Does nothing if it has already run."""
        self._table.upsert(
            credits.selectExpr(
                *_FIELDS, "'kept' AS origin", "bigint(NULL) AS report_no"
            ),
            INITIAL,
        )

    def merge(self, lines: DataFrame, batch: str | None = None) -> str:
        """Ingest delivered lines and atomically upsert the latest report for each credit.

        ``row_no`` must keep increasing across deliveries. A report is applied only if its number is higher than
        the stored report's, so replayed or stale reports have no effect, whatever their batch name.
        Returns the batch name; see :meth:`DeliveryIngestionStore.accept`.
        """
        batch = self.inbox.accept(lines, batch)
        if batch in self._table.batches():
            return batch
        reports = self.inbox.reports.read(batch)
        latest_df = reports.groupBy(CREDIT_ID).agg(
            max_by(struct(*_FIELDS), ROW_NO).alias("report"),
            F.max(ROW_NO).alias(ROW_NO),
        )
        existing_df = self._table.look_up(reports.select(CREDIT_ID)).select(
            CREDIT_ID, "origin", "report_no"
        )
        changes = latest_df.join(existing_df, CREDIT_ID, "left").filter(
            f"report_no IS NULL OR {ROW_NO} > report_no"
        )
        origin_expr = (
            "if(origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin"
        )
        self._table.upsert(
            changes.selectExpr("report.*", origin_expr, f"{ROW_NO} AS report_no"), batch
        )
        return batch

    def read(self) -> DataFrame:
        """Return one row per credit, with its ``origin``."""
        return self._table.read().drop("report_no")

    def credits_of(self, applicants: DataFrame) -> DataFrame:
        """Return the rows of :meth:`read` that belong to the given applicants."""
        return self._table.look_up(applicants.select(APPLICANT_ID)).drop("report_no")

    def owners_touched_by(self, batch: str) -> DataFrame:
        """Return the applicant IDs of the previous and new owners of the credits changed by a merged batch."""
        changed_df = self._table.changes(batch)
        previous_df = self._table.look_up(changed_df.select(CREDIT_ID), before=batch)
        return (
            previous_df.select(APPLICANT_ID)
            .union(changed_df.select(APPLICANT_ID))
            .dropna()
            .distinct()
        )


class BureauFeatureStore:
    """Stores incrementally maintained bureau features. ``refreshed`` marks the rows recomputed after a delivery."""

    def __init__(
        self, spark: SparkSession, folder: str, recipe: FeatureConfig = CLASSIC_CONFIG
    ) -> None:
        self.register = CreditStore(spark, folder)
        self._flags = KeyedTable(spark, f"{folder}/flags", [CREDIT_ID])
        self._features = KeyedTable(spark, f"{folder}/features", [APPLICANT_ID])
        self._recipe = recipe

    def load(self, credits: DataFrame, balance: DataFrame) -> None:
        """Store the initial credits and features. Balance flags are stored too, so refreshes never read the balances."""
        if self._features.batches():
            return
        run_concurrently(
            credits.sparkSession,
            lambda: self.register.load(credits),
            lambda: self._flags.upsert(
                aggregate_credit_balances(balance, self._recipe), INITIAL
            ),
        )
        self._features.upsert(
            self._summarise(self.register.read(), self._flags.read(), refreshed=False),
            INITIAL,
        )

    def refresh(self, lines: DataFrame, batch: str | None = None) -> None:
        """Merge a batch of delivered lines and recompute features for the affected applicants only.

        An applicant's row is deleted when their last credit is reassigned. If the job stops between the merge
        and the refresh, retrying the batch under the same name completes it.
        """
        batch = self.register.merge(lines, batch)
        if batch in self._features.batches():
            return
        affected_applicants = checkpoint(self.register.owners_touched_by(batch))
        credits = checkpoint(self.register.credits_of(affected_applicants))
        flags = self._flags.look_up(credits.select(CREDIT_ID))
        keys_to_delete = affected_applicants.subtract(
            credits.select(APPLICANT_ID).distinct()
        )
        self._features.upsert(
            self._summarise(credits, flags, refreshed=True), batch, keys_to_delete
        )

    def read(self) -> DataFrame:
        """Return one row per applicant with at least one credit."""
        return self._features.read()

    def _summarise(
        self, credits: DataFrame, flags: DataFrame, refreshed: bool
    ) -> DataFrame:
        return build_bureau_features(
            credits.drop("origin"), flags, self._recipe
        ).withColumn("refreshed", lit(refreshed))
