"""Statement deliveries as streams: judge, post and total batches as their rows arrive.

Staged header and line rows (and, for alerts, delivery rows) arrive as
Structured Streaming sources in order of ``received_at``. Every row of a
batch carries the batch's arrival time, so once any row with a later arrival
time has been seen, all rows of the earlier batches are in. Each micro-batch

1. appends its rows to staged tables in the state folder, partitioned by
   arrival month so later reads prune to the months that matter;
2. advances the arrival horizon, the latest ``received_at`` seen;
3. takes the batches received before the horizon that have no outcome yet,
   judges exactly those with the ordinary batch rules, and appends their
   outcomes, error-log rows, ledger months and totals.

Every write skips what an earlier attempt of the same micro-batch already
wrote, so a restart from the stream checkpoint emits nothing twice. ``finish``
judges the batches still waiting when the input has ended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans import analytics
from ledgerflow.plans.ledger import LedgerPlan
from ledgerflow.plans.load import load_batches, plan_for_store
from ledgerflow.plans.validation import DEFAULT_AS_OF, BatchChecks
from ledgerflow.session import empty_frame, materialize
from ledgerflow.sources.store import LedgerStore
from ledgerflow.sources.tables import Inputs

OUTCOME_SCHEMA = "batch_id bigint, status string, rule string, header_rows bigint, line_rows bigint"
ALERT_SCHEMA = "batch_id bigint, period string, received_at timestamp_ntz, days_late int"
TOTALS_SCHEMA = "entity_id string, period string, batch_id bigint, lines bigint, debits decimal(38,4)"


def tagged(df: DataFrame, kind: str) -> DataFrame:
    """A stream of staged rows tagged with what they are, ready to be unioned."""
    return df.withColumn("kind", F.lit(kind))


class DeliveryStream:
    """State and micro-batch logic of a statement delivery stream.

    ``statics`` supplies the dictionaries (and ``deliveries`` unless delivery
    rows are part of the stream). ``post`` also loads accepted batches into the
    ledger store under the state folder and keeps month totals current;
    ``alerts`` raises late-delivery alerts instead of judging batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        statics: Inputs,
        post: bool = False,
        alerts: bool = False,
        as_of: _dt.date = DEFAULT_AS_OF,
        max_days_late: int = 45,
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.statics = statics
        self.post = post
        self.alerts = alerts
        self.as_of = as_of
        self.max_days_late = max_days_late
        self.store = LedgerStore(spark, f"{self.state}/ledger-store")

    # ---- state tables ------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _exists(self, name: str) -> bool:
        return self._fs_exists(self._path(name))

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        if self._exists(name):
            reader = self.spark.read
            return (reader.schema(schema) if schema else reader).parquet(self._path(name))
        if schema is None:
            raise FileNotFoundError(self._path(name))
        return empty_frame(self.spark, schema)

    def outcomes(self) -> DataFrame:
        return self._read("outcomes", OUTCOME_SCHEMA)

    def alerts_table(self) -> DataFrame:
        return self._read("alerts", ALERT_SCHEMA)

    def totals(self) -> DataFrame:
        """The latest version of the month totals."""
        if not self._exists("totals"):
            return empty_frame(self.spark, TOTALS_SCHEMA)
        versions = self._total_versions()
        return versions.filter(F.col("version") == self._latest_version()).drop("version")

    def _total_versions(self) -> DataFrame:
        return self.spark.read.schema(f"{TOTALS_SCHEMA}, version int").parquet(self._path("totals"))

    def _latest_version(self) -> int:
        """-1 before the first month has a total."""
        latest = self._total_versions().agg(F.max("version")).first()[0] if self._exists("totals") else None
        return -1 if latest is None else latest

    def _staged(self, kind: str, months: list[str] | None = None) -> DataFrame | None:
        """The staged rows of one kind, or only those that arrived in the given months."""
        name = f"staged/{kind}"
        if kind not in self._schemas or not self._exists(name):
            return None
        schema = StructType([*self._schemas[kind].fields, StructField("arrival_month", StringType())])
        rows = self.spark.read.schema(schema).parquet(self._path(name))
        return (rows if months is None else rows.filter(F.col("arrival_month").isin(months))).drop("arrival_month")

    # ---- micro-batch logic ----------------------------------------------------------

    def _append_staged(self, rows: DataFrame) -> None:
        for kind, own in self._columns.items():
            # Columns of the other kinds are null here; keep this kind's own.
            (
                rows.filter(F.col("kind") == kind)
                .select(*own)
                .withColumn("arrival_month", F.date_format("received_at", "yyyyMM"))
                .write.mode("append")
                .partitionBy("arrival_month")
                .parquet(self._path(f"staged/{kind}"))
            )

    _columns: dict[str, list[str]] = {}
    _schemas: dict = {}

    def stream_of(self, **streams: DataFrame) -> DataFrame:
        """Union the given streams (``headers``, ``lines``, ``deliveries``) into one tagged stream."""
        self._columns = {kind: list(df.columns) for kind, df in streams.items()}
        self._schemas = {kind: df.schema for kind, df in streams.items()}
        out = None
        for kind, df in streams.items():
            t = tagged(df, kind)
            out = t if out is None else out.unionByName(t, allowMissingColumns=True)
        return out

    def _deliveries(self) -> DataFrame:
        staged = self._staged("deliveries")
        if staged is not None:
            return staged.select("batch_id", "received_at", "loaded_by").dropDuplicates(["batch_id"])
        return self.statics.deliveries.select("batch_id", "received_at", "loaded_by")

    def _horizon(self):
        """The latest arrival time every stream has reached.

        Each stream is in arrival order on its own, so rows received before
        the smallest of the streams' latest arrival times are all in.
        """
        latest = []
        for kind in self._columns:
            staged = self._staged(kind)
            value = staged.agg(F.max("received_at")).first()[0] if staged is not None else None
            if value is None:
                return _dt.datetime.min
            latest.append(value)
        return min(latest) if latest else None

    def _judge(self, horizon) -> None:
        batches = self._deliveries()
        if horizon is not None:
            batches = batches.filter(F.col("received_at") < F.lit(horizon))
        done = self._read("judged", "batch_id bigint") if self.alerts else self.outcomes()
        pending = materialize(batches.join(done.select("batch_id"), "batch_id", "left_anti"), "stream-pending")
        # A batch's rows carry its arrival time, so those of other months need not be read.
        months = [row[0] for row in pending.select(F.date_format("received_at", "yyyyMM")).distinct().collect()]
        if not months:
            return
        ids = pending.select("batch_id")
        headers = self._staged("headers", months)
        if headers is None:
            headers = empty_frame(self.spark, self.statics.stmt_headers.schema)
        if self.alerts:
            raised = analytics.late_deliveries(
                pending.select("batch_id", "received_at"), headers.join(ids, "batch_id", "left_semi"),
                self.max_days_late,
            )
            already = self.alerts_table().select("batch_id")
            raised.join(already, "batch_id", "left_anti").write.mode("append").parquet(self._path("alerts"))
            # Every judged batch is remembered, alert or not, so none is judged twice.
            ids.write.mode("append").parquet(self._path("judged"))
            return
        lines = self._staged("lines", months)
        if lines is None:
            lines = empty_frame(self.spark, self.statics.stmt_lines.schema)
        checks = BatchChecks(
            headers_raw=headers.join(ids, "batch_id", "left_semi"),
            lines_raw=lines.join(ids, "batch_id", "left_semi"),
            batches=pending,
            firms=self.statics.firms,
            bank_accounts=self.statics.bank_accounts,
            client_addresses=self.statics.client_addresses,
            as_of=self.as_of,
        )
        if self.post:
            plan = LedgerPlan(checks, self.statics.client_register, self.statics.opening_balances)
            plan = plan_for_store(plan, self.store)
            load_batches(plan, self.store)
            self._update_totals()
        else:
            self.store.log_rejections(checks.error_log())
        checks.outcomes().write.mode("append").parquet(self._path("outcomes"))

    def _update_totals(self) -> None:
        """Take over the totals of the months that another batch supplies than the totals know, keep the rest.

        A stop between load and totals leaves such months behind, and the next micro-batch finds them.
        """
        fresh = (
            self.store.months()
            .join(self.totals(), ["period", "entity_id", "batch_id"], "left_anti")
            .select("entity_id", "period", "batch_id", "lines", F.col("amount").alias("debits"))
        )
        touched = fresh.select("period", "entity_id")
        kept = self.totals().join(touched, ["period", "entity_id"], "left_anti")
        version = self._latest_version() + 1
        kept.unionByName(fresh).withColumn("version", F.lit(version)).write.mode("append").partitionBy(
            "version"
        ).parquet(self._path("totals"))

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        """Handle one micro-batch of the unioned stream."""
        marker = self._path(f"epochs/{epoch_id}")
        if not self._fs_exists(marker):
            self._append_staged(rows)
            self.spark.createDataFrame([(epoch_id,)], "epoch long").write.parquet(marker)
        self._judge(self._horizon())

    def finish(self) -> None:
        """Judge every batch still waiting once the input has ended."""
        self._judge(None)

    def file_stream(self, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
        """A stream of staged rows from Parquet files arriving in ``path``, oldest first."""
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(path)
        )

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Process everything available now, then stop."""
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q
