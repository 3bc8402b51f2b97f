"""Declared schemas and readers of the stored Parquet tables.

Every table is read with its schema declared, never inferred, so that batch
and streaming readers agree and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PIXEL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("app", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]
)

EVENT_CSV_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_DOCUMENTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

MODEL_ANNOUNCEMENTS = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("app", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

ACCURACY_TARGETS = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("expected_accuracy", T.DoubleType()),
        T.StructField("stated_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

TIMED_VALUES = T.StructType(
    [
        T.StructField("epoch_ms", T.LongType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("series_value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "pixel_events": PIXEL_EVENTS,
    "event_csv_lines": EVENT_CSV_LINES,
    "model_documents": MODEL_DOCUMENTS,
    "model_announcements": MODEL_ANNOUNCEMENTS,
    "accuracy_targets": ACCURACY_TARGETS,
    "timed_values": TIMED_VALUES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
