"""The model registry: which versions exist per application, and since when.

Announcements are an append-only stream of paths.  A version enters the
registry with its first announcement and is never removed; a later line for
the same version (even with another path) changes nothing.  The registry is
tiny next to the event stream and is joined to it as a broadcast side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelserve.functions.paths import make_model_id, strip_space, version_from_path
from modelserve.operators.joins import join_small


def parse_announcements(announcements: DataFrame) -> DataFrame:
    """Each announcement line with its cleaned path and parsed version."""
    path = strip_space(F.col("line"))
    return announcements.select(
        "received_at",
        "app",
        "line",
        path.alias("path"),
        version_from_path(path).alias("version"),
    )


def to_control_messages(announcements: DataFrame) -> DataFrame:
    """One 'add' message per announcement whose path carries a version."""
    parsed = parse_announcements(announcements).where(F.col("version").isNotNull())
    return parsed.select(
        F.lit("add").alias("kind"),
        "app",
        "version",
        "path",
        F.col("received_at").alias("announced_at"),
    )


def active_versions(announcements: DataFrame) -> DataFrame:
    """The registry: one row per (app, version) from its first announcement.

    The earliest ``received_at`` wins; on a tie the smallest path wins.
    """
    parsed = parse_announcements(announcements).where(F.col("version").isNotNull())
    first = parsed.groupBy("app", "version").agg(
        F.min(F.struct("received_at", "path")).alias("first")
    )
    return first.select(
        "app",
        "version",
        make_model_id(F.col("app"), F.col("version")).alias("model_id"),
        F.col("first.path").alias("path"),
        F.col("first.received_at").alias("active_from"),
    )


def registry_from_control(control: DataFrame) -> DataFrame:
    """The registry from stored control messages (kind, app, version, path, announced_at)."""
    first = (
        control.where((F.col("kind") == "add") & F.col("version").isNotNull())
        .groupBy("app", "version")
        .agg(F.min(F.struct("announced_at", "path")).alias("first"))
    )
    return first.select(
        "app",
        "version",
        make_model_id(F.col("app"), F.col("version")).alias("model_id"),
        F.col("first.path").alias("path"),
        F.col("first.announced_at").alias("active_from"),
    )


def model_ids(registry: DataFrame) -> DataFrame:
    return registry.select("app", "version", "model_id")


def latest_version_timeline(registry: DataFrame) -> DataFrame:
    """Per app, the intervals in which each version was the highest announced.

    A lower version announced later starts no interval; the last interval is
    open (``valid_to`` NULL).
    """
    per_time = registry.groupBy("app", "active_from").agg(F.max("version").alias("top"))
    ordered = Window.partitionBy("app").orderBy("active_from")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rises = (
        per_time.select(
            "app",
            "active_from",
            F.max("top").over(so_far).alias("latest_version"),
            F.max("top").over(before).alias("previous"),
        )
        .where(F.col("previous").isNull() | (F.col("latest_version") > F.col("previous")))
    )
    return rises.select(
        "app",
        F.col("active_from").alias("valid_from"),
        F.lead("active_from").over(ordered).alias("valid_to"),
        "latest_version",
    )


def fan_out_versions(events: DataFrame, registry: DataFrame) -> DataFrame:
    """One copy of each event per version of its app announced at or before
    the event's arrival.  Nothing is backfilled; repeated rows each count."""
    versions = registry.select(
        F.col("app").alias("v_app"), "version", "model_id", "active_from"
    )
    cond = (F.col("app") == F.col("v_app")) & (F.col("active_from") <= F.col("received_at"))
    joined = join_small(events, versions, cond, "inner")
    return joined.select(
        "event_id", "app", "occurred_at", "received_at", "r", "g", "b", "label",
        "version", "model_id",
    )


def attach_expected_accuracy(registry: DataFrame, targets: DataFrame) -> DataFrame:
    """Each registry row with its owners' expected accuracy (0.0 when unstated).

    Among stated values the latest ``stated_at`` wins, then the larger value.
    """
    stated = (
        targets.where(F.col("expected_accuracy").isNotNull())
        .groupBy("app", "version")
        .agg(F.max(F.struct("stated_at", "expected_accuracy")).alias("best"))
        .select(
            "app",
            "version",
            F.col("best.expected_accuracy").alias("expected_accuracy"),
            F.col("best.stated_at").alias("stated_at"),
        )
    )
    joined = registry.join(stated, ["app", "version"], "left")
    return joined.select(
        "app",
        "version",
        "model_id",
        F.coalesce("expected_accuracy", F.lit(0.0)).alias("expected_accuracy"),
        "stated_at",
    )
