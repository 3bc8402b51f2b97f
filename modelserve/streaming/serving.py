"""The serving stream.

Two streaming queries share a job folder:

1. the control query appends each announcement's 'add' message to a stored
   control table (a file sink, exactly once);
2. the event query scores each micro-batch in ``foreachBatch``: it reads the
   control table once, derives the registry current at that batch, joins the
   batch to it (``active_from <= received_at``), scores, classifies and
   counts, and writes every output into ``<output>/batch_id=<N>`` with
   overwrite, so that a batch retried after a failure replaces its own rows.

Running accuracy continues across batches from per-model counters stored in
``state/totals/batch_id=<N>``; batch N reads the counters of the latest batch
before N, so a rerun of N starts from the same values.  Stream progress lives
in Spark checkpoints under the job folder, so a restart with the same folder
resumes where it stopped.  The stream gives the batch result when each
announcement is stored before the events received after it are processed
and batches arrive in ``received_at`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelserve.config import checkpoint_root
from modelserve.folders import complete_numbers, exists, file_system, mark_complete
from modelserve.functions.text import accuracy_text, pixel_text, prediction_text
from modelserve.operators import accuracy, registry, scoring
from modelserve.operators.accuracy import event_day
from modelserve.sources.pmml import load_models

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("successes", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("event_day", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("successes", T.LongType()),
        T.StructField("final", T.BooleanType()),
    ]
)
WATERMARK_SCHEMA = T.StructType([T.StructField("latest_arrival", T.TimestampType())])
CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("announced_at", T.TimestampType()),
    ]
)

# Columns of the stored scored rows: the scoring result and what the text
# outputs print.
STORED_COLUMNS = [
    "event_id", "app", "occurred_at", "received_at", "r", "g", "label",
    "version", "model_id", "status", "score",
]

# Columns of the stored counted rows, beside their counts.
COUNTED_COLUMNS = ["event_id", "app", "occurred_at", "received_at", "label", "version", "model_id"]

ALL_OUTPUTS = frozenset({"scored", "text", "accuracy", "totals", "daily", "latest_error"})
# Outputs with running accuracy, for which a batch is scored in order of arrival.
ORDERED_OUTPUTS = frozenset({"text", "accuracy", "latest_error"})


def read_state(spark: SparkSession, folder: str, before: int, schema: T.StructType | str) -> DataFrame:
    """The state written by the latest committed batch before ``before``."""
    earlier = [b for b in complete_numbers(spark, folder, "batch_id=") if b < before]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={earlier[-1]}")


class ServingStream:
    """The serving stream of one job folder.

    ``documents`` reads the model store (path, content, modified_at); every
    batch calls it anew, so it sees files stored while the stream runs.
    ``targets`` (accuracy_targets) feeds the
    latest-version error report; ``lateness_seconds`` bounds how late an event
    may arrive and still count in the daily figures.  Text outputs are plain files
    unless ``compression`` names a codec, such as ``gzip``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        documents: Callable[[], DataFrame],
        targets: DataFrame | None = None,
        outputs: frozenset[str] = ALL_OUTPUTS,
        method: str = "arrow",
        lateness_seconds: int = 2 * 86400,
        compression: str | None = None,
    ):
        checkpoint_root(spark)
        self.spark = spark
        self.job_dir = job_dir.rstrip("/")
        self.documents = documents
        self.targets = targets
        self.outputs = outputs
        self.method = method
        self.lateness_seconds = lateness_seconds
        self.compression = compression
        # State folders written by this instance, by state name.
        self._state_written: dict[str, set[int]] = {}

    # ------------------------------------------------------------ folders

    def path(self, name: str) -> str:
        return f"{self.job_dir}/{name}"

    @property
    def control_path(self) -> str:
        return self.path("control")

    # ------------------------------------------------------------ queries

    def start_control(self, announcements: DataFrame, trigger: dict | None = None):
        """Append the stream's 'add' messages to the stored control table."""
        messages = registry.to_control_messages(announcements)
        writer = (
            messages.writeStream.format("parquet")
            .option("path", self.control_path)
            .option("checkpointLocation", self.path("checkpoints/control"))
            .outputMode("append")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def start_events(self, events: DataFrame, trigger: dict | None = None):
        """Score the event stream batch by batch."""
        writer = events.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.path("checkpoints/events")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run(self, announcements: DataFrame, events: DataFrame) -> None:
        """Store all available announcements, score all available events, stop."""
        self.start_control(announcements).awaitTermination()
        self.start_events(events).awaitTermination()

    def start(self, announcements: DataFrame, events: DataFrame, trigger: dict) -> tuple:
        """Store the announcements made so far, then run both queries side by
        side: a version announced later scores from the next event batch on.
        Returns the control query and the event query."""
        self.start_control(announcements).awaitTermination()
        return self.start_control(announcements, trigger), self.start_events(events, trigger)

    # ------------------------------------------------------------ batches

    def current_registry(self) -> DataFrame:
        if exists(self.spark, self.control_path):
            control = self.spark.read.schema(CONTROL_SCHEMA).parquet(self.control_path)
        else:
            control = self.spark.createDataFrame([], CONTROL_SCHEMA)
        return registry.registry_from_control(control)

    def write(self, df: DataFrame, name: str, batch_id: int, fmt: str = "parquet") -> None:
        target = f"{self.path(name)}/batch_id={batch_id}"
        writer = df.write.mode("overwrite")
        if fmt == "text":
            writer.text(target, compression=self.compression)
        else:
            writer.parquet(target, compression="zstd")
        mark_complete(self.spark, target)
        if name.startswith("state/"):
            self._state_written.setdefault(name, set()).add(batch_id)

    def drop_old_state(self, batch_id: int) -> None:
        """Remove state folders this instance wrote for batches before
        ``batch_id - 1``: a rerun of ``batch_id`` reads only the state of the
        batch before it, so older state is never read again."""
        for name, written in self._state_written.items():
            for old in sorted(b for b in written if b < batch_id - 1):
                fs, hpath = file_system(self.spark, f"{self.path(name)}/batch_id={old}")
                fs.delete(hpath, True)
                written.discard(old)

    def current_models(self, batch_id: int) -> DataFrame:
        """The model table of the documents now in the store.

        Parsed models are kept below ``models``; a batch parses only documents that are
        new or changed since.
        """
        spark = self.spark
        documents = self.documents()
        folder = self.path("models")

        def parsed(batches: list[int]) -> DataFrame:
            paths = [f"{folder}/batch_id={b}" for b in batches]
            return spark.read.parquet(*paths) if paths else spark.createDataFrame([], "path string, modified_at timestamp")

        version = ["path", "modified_at"]
        earlier = [b for b in complete_numbers(spark, folder, "batch_id=") if b < batch_id]
        new = documents.join(parsed(earlier).select(*version), version, "left_anti")
        if not earlier or not new.isEmpty():
            self.write(load_models(new).join(new.select(*version), "path"), "models", batch_id)
            earlier.append(batch_id)
        return parsed(earlier).join(documents.select(*version), version, "left_semi").drop("modified_at")

    def served_batch(self, batch_id: int, reg: DataFrame) -> DataFrame:
        """The versions of ``reg`` with their models, stored for the batch."""
        self.write(scoring.served_versions(reg, self.current_models(batch_id)), "state/served", batch_id)
        return self.spark.read.parquet(f"{self.path('state/served')}/batch_id={batch_id}")

    def scored_batch(self, batch: DataFrame, batch_id: int, reg: DataFrame) -> tuple[DataFrame, list[Broadcast]]:
        """The batch scored by the versions of ``reg``, with the shared model parameters
        to destroy after use."""
        served = self.served_batch(batch_id, reg)
        shares = scoring.share_models(served)
        return scoring.score_attached(scoring.attach_models(batch, served), served, self.method, shares), shares

    def score_batch(self, batch: DataFrame, batch_id: int, reg: DataFrame) -> DataFrame:
        """The batch scored by the versions of ``reg``, written once and read back."""
        scored, shares = self.scored_batch(batch, batch_id, reg)
        self.write(scored.select(*STORED_COLUMNS), "scored", batch_id)
        for share in shares:
            share.destroy()
        return self.spark.read.parquet(f"{self.path('scored')}/batch_id={batch_id}")

    def score_batch_in_order(self, batch: DataFrame, batch_id: int, reg: DataFrame) -> DataFrame:
        """The batch scored by the versions of ``reg`` and counted up in order of arrival,
        written once and read back.  Rows that don't count are kept only for outputs that
        show them."""
        all_rows = bool(self.outputs & {"scored", "text"})
        columns = STORED_COLUMNS if all_rows else COUNTED_COLUMNS
        served = self.served_batch(batch_id, reg)
        shares = scoring.share_models(served)
        folder = f"{self.path('state/running')}/batch_id={batch_id}"
        rows = accuracy.score_in_order(
            batch, served, columns, folder, self.method, shares, counted_only=not all_rows
        )
        self._state_written.setdefault("state/running", set()).add(batch_id)
        for share in shares:
            share.destroy()
        return rows

    def count_batch(self, counted: DataFrame, batch_id: int) -> DataFrame:
        """Counted rows and successes per version, event day and whether the event came
        in time for the daily figures, written once: all that the counters need."""
        lateness = F.unix_micros("received_at") - F.unix_micros("occurred_at")
        counts = counted.groupBy(
            "app", "version", "model_id",
            event_day(F.col("occurred_at")).alias("event_day"),
            (lateness <= F.lit(self.lateness_seconds * 1_000_000)).alias("on_time"),
        ).agg(F.count(F.lit(1)).alias("events"), F.sum("hit").alias("successes"))
        self.write(counts, "state/counts", batch_id)
        return self.spark.read.schema(counts.schema).parquet(f"{self.path('state/counts')}/batch_id={batch_id}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        reg = self.current_registry()
        if self.outputs & ORDERED_OUTPUTS:
            stored = self.score_batch_in_order(batch, batch_id, reg)
            if "scored" in self.outputs:
                self.write(stored.select(*STORED_COLUMNS), "scored", batch_id)
            counts = self.count_batch(stored.where(F.col("hit").isNotNull()), batch_id)
        elif "scored" in self.outputs:
            stored = self.score_batch(batch, batch_id, reg)
            counts = self.count_batch(accuracy.counted_rows(scoring.classify(stored)), batch_id)
        else:
            scored, shares = self.scored_batch(batch, batch_id, reg)
            counts = self.count_batch(accuracy.counted_rows(scoring.classify(scored)), batch_id)
            for share in shares:
                share.destroy()

        if "text" in self.outputs:
            pixel = pixel_text(F.col("r"), F.col("g"), F.col("label"), F.col("model_id"), F.col("occurred_at"))
            self.write(stored.select(pixel.alias("value")), "main-stream", batch_id, "text")
            line = prediction_text(pixel, F.col("score"), F.col("status") == "ok")
            self.write(stored.select(line.alias("value")), "predicted", batch_id, "text")

        previous = read_state(spark, self.path("state/totals"), batch_id, TOTALS_SCHEMA)
        if self.outputs & ORDERED_OUTPUTS:
            rows = accuracy.running_counts(stored, offsets=previous, extra_columns=["app", "version"])
            if self.outputs & {"accuracy", "text"}:
                self.write(rows, "accuracy", batch_id)
                rows = spark.read.parquet(f"{self.path('accuracy')}/batch_id={batch_id}")
            if "text" in self.outputs:
                line = accuracy_text(F.col("model_id"), F.col("accuracy"))
                self.write(rows.select(line.alias("value")), "accuracy-stream", batch_id, "text")
            if "latest_error" in self.outputs and self.targets is not None:
                timeline = registry.latest_version_timeline(reg)
                latest = accuracy.keep_latest_version(rows, timeline)
                expected = registry.attach_expected_accuracy(reg, self.targets)
                self.write(accuracy.latest_version_error_report(latest, expected), "latest_error", batch_id)

        if "daily" in self.outputs:
            # Rows later than the bound are left out.  A day is final once the
            # latest arrival seen minus the bound has passed the day's end.
            today = counts.where("on_time").select("model_id", "event_day", "events", "successes")
            before = read_state(spark, self.path("state/daily"), batch_id, DAILY_SCHEMA)
            seen = read_state(spark, self.path("state/watermark"), batch_id, WATERMARK_SCHEMA)
            latest = seen.unionByName(batch.select(F.max("received_at").alias("latest_arrival"))).agg(
                F.max("latest_arrival").alias("latest_arrival")
            )
            daily = before.drop("final").unionByName(today).groupBy("model_id", "event_day").agg(
                F.sum("events").cast("long").alias("events"), F.sum("successes").cast("long").alias("successes")
            )
            self.write(latest, "state/watermark", batch_id)
            latest_arrival = spark.read.schema(WATERMARK_SCHEMA).parquet(
                f"{self.path('state/watermark')}/batch_id={batch_id}"
            ).first()
            watermark = latest_arrival["latest_arrival"] if latest_arrival else None
            day_end = (F.unix_date("event_day").cast("long") + 1) * 86400
            if watermark is None:
                final = F.lit(False)
            else:
                final = day_end + F.lit(self.lateness_seconds) <= F.unix_seconds(F.lit(watermark))
            daily = daily.select("model_id", "event_day", "events", "successes", final.alias("final"))
            self.write(daily, "state/daily", batch_id)

        # Counters last: a batch is complete once its totals are stored.
        batch_totals = counts.groupBy("app", "version", "model_id").agg(
            F.sum("events").alias("events"), F.sum("successes").alias("successes")
        )
        totals = previous.unionByName(batch_totals).groupBy("app", "version", "model_id").agg(
            F.sum("events").cast("long").alias("events"), F.sum("successes").cast("long").alias("successes")
        )
        if "totals" in self.outputs:
            touched = batch_totals.select("model_id")
            self.write(totals.join(touched, "model_id", "left_semi"), "updates", batch_id)
        self.write(totals, "state/totals", batch_id)
        self.drop_old_state(batch_id)

    # ------------------------------------------------------------ results

    def read_output(self, name: str) -> DataFrame:
        """All batches of one output (Parquet outputs), without the batch column."""
        df = self.spark.read.parquet(self.path(name))
        return df.drop("batch_id")

    def read_text(self, name: str) -> DataFrame:
        return self.spark.read.text(self.path(name))

    def latest_state(self, name: str, schema: T.StructType | str) -> DataFrame:
        return read_state(self.spark, self.path(f"state/{name}"), 1 << 62, schema)
