"""The serving pipeline over one data folder, built once and shared by jobs.

registry (announcements) -> served versions (registry + model table)
-> attached (events fanned out to versions, with status)
-> scored -> classified -> counted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from modelserve.config import checkpoint_root, run_folder
from modelserve.operators import accuracy, registry, scoring
from modelserve.sources.pmml import stored_models
from modelserve.sources.tables import Tables


COUNTED_COLUMNS = [
    "app", "version", "model_id", "event_id", "occurred_at", "received_at", "label", "prediction", "hit",
]


class Serving:
    """Lazily built stages of the serving job for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, method: str = "arrow"):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.method = method

    @cached_property
    def registry(self) -> DataFrame:
        return registry.active_versions(self.tables.model_announcements)

    @cached_property
    def models(self) -> DataFrame:
        return stored_models(self.tables.model_documents)

    @cached_property
    def served(self) -> DataFrame:
        """Registry joined to the model table, written once per job to the
        checkpoint folder so that the documents are parsed only once."""
        checkpoint_root(self.spark)
        return scoring.served_versions(self.registry, self.models).checkpoint(eager=True)

    @cached_property
    def events(self) -> DataFrame:
        return self.tables.pixel_events

    @cached_property
    def attached(self) -> DataFrame:
        return scoring.attach_models(self.events, self.served)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_attached(self.attached, self.served, self.method)

    @cached_property
    def classified(self) -> DataFrame:
        return scoring.classify(self.scored)

    @cached_property
    def counted(self) -> DataFrame:
        return accuracy.counted_rows(self.classified)

    @cached_property
    def timeline(self) -> DataFrame:
        return registry.latest_version_timeline(self.registry)

    @cached_property
    def counted_table(self) -> DataFrame:
        """The counted rows, written once to the checkpoint folder.

        Ordered scans read their input twice (to sample range bounds, then
        to sort); reading a stored table keeps scoring from running twice and
        cuts the lineage, so a lost executor never re-scores.
        """
        path = f"{run_folder(self.spark, 'counted')}/rows"
        self.counted.select(*COUNTED_COLUMNS).write.parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def running(
        self, extra_columns: list[str] | None = None, choose: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """The counted rows with their model's running accuracy, scored and counted in one pass.

        Tagged rows that ``choose`` drops are neither scored nor counted."""
        columns = ["app", "version", "model_id", "event_id", "received_at", "label"]
        folder = f"{run_folder(self.spark, 'running')}/rows"
        rows = accuracy.score_in_order(
            self.events, self.served, columns, folder, self.method, counted_only=True, choose=choose
        )
        return accuracy.running_counts(rows, extra_columns=extra_columns)
