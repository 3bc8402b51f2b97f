"""Monitoring reports over the serving pipeline's stages.

All are aggregates with map-side partial aggregation; none gathers an
application's or a model's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelserve.operators.accuracy import event_day
from modelserve.operators.joins import join_small
from modelserve.operators.registry import parse_announcements
from modelserve.operators.scoring import is_hit


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def accuracy_vs_expected(model_acc: DataFrame, expected: DataFrame) -> DataFrame:
    """Observed accuracy beside expected accuracy (0.0 when unstated)."""
    exp = expected.select("model_id", "expected_accuracy")
    joined = join_small(model_acc, exp, "model_id", "left")
    expected_acc = F.coalesce("expected_accuracy", F.lit(0.0))
    return joined.select(
        "app", "version", "model_id", "events", "successes", "accuracy",
        expected_acc.alias("expected_accuracy"),
        (F.col("accuracy") - expected_acc).alias("gap"),
    )


def underperforming_versions(vs_expected: DataFrame, margin: float = 0.05) -> DataFrame:
    """Versions whose accuracy falls short of a stated target by more than ``margin``."""
    return vs_expected.where(
        (F.col("expected_accuracy") > 0)
        & (F.col("accuracy") < F.col("expected_accuracy") - F.lit(margin))
    )


def best_version_per_app(model_acc: DataFrame) -> DataFrame:
    """Per app the version with the best accuracy; ties to more events, then
    the higher version.  The window runs over the per-version totals only."""
    rank = Window.partitionBy("app").orderBy(
        F.col("accuracy").desc(), F.col("events").desc(), F.col("version").desc()
    )
    return (
        model_acc.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("app", "version", "model_id", "events", "accuracy")
    )


def version_agreement(
    classified: DataFrame, event: tuple[str, ...] = ("event_id",), number: str | None = None
) -> DataFrame:
    """Per app and pair of versions a < b, how often both predict the same
    class on the events both classified (each event once).

    Rows are grouped once by (app, event_id).  The fan-out leaves an event's
    versions side by side, so they are gathered before the shuffle and an event
    moves once.  They form a small set bounded by the app's registry, from which
    the pairs come.

    ``event`` names the columns that tell an application's events apart.  Where a row
    stands for several events, ``number`` names the column that has their number.
    """
    n = F.lit(1) if number is None else F.col(number)
    per_event = classified.groupBy("app", *event).agg(
        F.max(n.cast("long")).alias("n"),
        F.array_sort(F.collect_set(F.struct("version", "prediction"))).alias("vp")
    )
    pairs = per_event.select(
        "app",
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    "vp",
                    lambda a: F.transform(
                        F.filter("vp", lambda b: b["version"] > a["version"]),
                        lambda b: F.struct(
                            a["version"].alias("version_a"),
                            b["version"].alias("version_b"),
                            (a["prediction"] == b["prediction"]).alias("same"),
                        ),
                    ),
                )
            )
        ).alias("p"),
    )
    totals = pairs.groupBy("app", F.col("p.version_a").alias("version_a"), F.col("p.version_b").alias("version_b")).agg(
        F.sum("n").alias("events"), F.sum(F.when(F.col("p.same"), F.col("n")).otherwise(0)).alias("agree")
    )
    return totals.select(
        "app", "version_a", "version_b", "events", "agree",
        (F.col("agree") / F.col("events")).alias("agreement"),
    )


def newest_two_versions(attached: DataFrame) -> DataFrame:
    """Per app with at least two versions that can score some event, the
    highest (challenger) and the next highest (champion)."""
    versions = attached.where(F.col("status") == "ok").select("app", "version").distinct()
    order = Window.partitionBy("app").orderBy(F.col("version").desc())
    return (
        versions.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= 2)
        .groupBy("app")
        .agg(
            F.min("version").alias("champion_version"),
            F.max("version").alias("challenger_version"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") == 2)
        .drop("_n")
    )


def of_versions(attached: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attached rows of the two versions that ``pairs`` names for their app."""
    wanted = pairs.select("app", F.explode(F.array("champion_version", "challenger_version")).alias("version"))
    return join_small(attached, wanted, ["app", "version"], "left_semi")


def champion_challenger(classified: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each app's challenger against its champion, on the labelled events both
    classified.  ``pairs``, of :func:`newest_two_versions`, is read several
    times, so callers store it first."""
    rows = classified.where(F.col("label").isNotNull()).select(
        "app", "version", "event_id", is_hit(F.col("label"), F.col("prediction")).alias("hit")
    )
    both = join_small(rows, pairs, "app")
    per_event = both.groupBy("app", "champion_version", "challenger_version", "event_id").agg(
        F.max(F.when(F.col("version") == F.col("champion_version"), F.col("hit").cast("int"))).alias("champ"),
        F.max(F.when(F.col("version") == F.col("challenger_version"), F.col("hit").cast("int"))).alias("chall"),
    ).where(F.col("champ").isNotNull() & F.col("chall").isNotNull())
    totals = per_event.groupBy("app", "champion_version", "challenger_version").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("champ").cast("long").alias("champion_successes"),
        F.sum("chall").cast("long").alias("challenger_successes"),
    )
    result = pairs.join(totals, ["app", "champion_version", "challenger_version"], "left")
    events = F.coalesce("events", F.lit(0)).cast("long")
    return result.select(
        "app", "champion_version", "challenger_version",
        events.alias("events"),
        F.coalesce("champion_successes", F.lit(0)).cast("long").alias("champion_successes"),
        F.coalesce("challenger_successes", F.lit(0)).cast("long").alias("challenger_successes"),
        F.when(events > 0, F.col("champion_successes") / events).alias("champion_accuracy"),
        F.when(events > 0, F.col("challenger_successes") / events).alias("challenger_accuracy"),
    )


def majority_baseline_accuracy(events: DataFrame) -> DataFrame:
    """Per app, the accuracy of always answering the more common label."""
    labelled = events.where(F.col("label").isNotNull())
    counts = labelled.groupBy("app").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("label") == 1).alias("_pos"),
        _count_if(F.col("label") == -1).alias("_neg"),
    )
    majority = F.when(F.col("_pos") > F.col("_neg"), F.lit(1)).otherwise(F.lit(-1))
    hits = F.when(F.col("_pos") > F.col("_neg"), F.col("_pos")).otherwise(F.col("_neg"))
    return counts.select(
        "app", "events", majority.alias("majority_label"), (hits / F.col("events")).alias("baseline_accuracy")
    )


def daily_positive_rate(classified: DataFrame) -> DataFrame:
    """Share of positive predictions per model and UTC day of event time."""
    per_day = classified.groupBy("model_id", event_day(F.col("occurred_at")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("predictions"), _count_if(F.col("prediction") == 1.0).alias("positives")
    )
    return per_day.select(
        "model_id", "event_day", "predictions", "positives",
        (F.col("positives") / F.col("predictions")).alias("positive_rate"),
    )


def invalid_model_report(served: DataFrame) -> DataFrame:
    """Registered versions that cannot score, with the reason."""
    return served.where(F.col("model_status") != "ok").select(
        "app", "version", "model_id", "path", F.col("model_status").alias("status")
    )


# Event ids that one task tells apart.
EVENTS_PER_TASK = 1_000_000


def event_quality_report(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per app, counts of repeated, incomplete, out-of-range, unlabelled,
    oddly labelled and late rows.

    A task that counts distinct events keeps their ids, so the number of tasks grows
    with the rows.
    """

    def out_of_range(c: str) -> Column:
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 255))

    late = (F.unix_micros("received_at") - F.unix_micros("occurred_at")) > F.lit(lateness_seconds * 1_000_000)
    measures = {
        "null_feature_rows": F.col("r").isNull() | F.col("g").isNull(),
        "out_of_range_rows": out_of_range("r") | out_of_range("g") | out_of_range("b"),
        "null_label_rows": F.col("label").isNull(),
        "odd_label_rows": F.col("label").isNotNull() & ~F.col("label").isin(1, -1),
        "late_rows": late,
    }
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_PER_TASK + 1)
    measured = events.select("app", "event_id", *[met.alias(name) for name, met in measures.items()])
    totals = measured.repartition(tasks, "app", "event_id").groupBy("app").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("event_id").alias("distinct_events"),
        *[_count_if(F.col(name)).alias(name) for name in measures],
    )
    return totals.select(
        "app", "total_rows", "distinct_events",
        (F.col("total_rows") - F.col("distinct_events")).alias("repeated_rows"),
        "null_feature_rows", "out_of_range_rows", "null_label_rows", "odd_label_rows", "late_rows",
    )


def scoring_status_summary(attached: DataFrame) -> DataFrame:
    """Tagged rows per model version and scoring status."""
    return attached.groupBy("app", "version", "model_id", "status").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def unserved_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per app, events that arrived before its first version was announced."""
    first = registry.groupBy("app").agg(F.min("active_from").alias("first_active_from"))
    joined = join_small(events.select("app", "received_at"), first, "app", "left")
    return joined.groupBy("app").agg(
        F.min("first_active_from").alias("first_active_from"),
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(
            F.col("first_active_from").isNull() | (F.col("received_at") < F.col("first_active_from"))
        ).alias("unserved_rows"),
    )


def version_lifecycle(served: DataFrame, announcements: DataFrame, attached: DataFrame) -> DataFrame:
    """One summary line per registered version."""
    announced = (
        parse_announcements(announcements)
        .where(F.col("version").isNotNull())
        .groupBy("app", "version")
        .agg(F.count(F.lit(1)).alias("announcements"))
    )
    ok = F.col("status") == "ok"
    traffic = attached.groupBy("app", "version").agg(
        F.count(F.lit(1)).alias("tagged_rows"),
        _count_if(ok).alias("scored_rows"),
        F.min(F.when(ok, F.col("received_at"))).alias("first_scored_at"),
        F.max(F.when(ok, F.col("received_at"))).alias("last_scored_at"),
    )
    base = served.select(
        "app", "version", "model_id", "path", F.col("model_status").alias("status"), "active_from"
    )
    joined = base.join(announced, ["app", "version"], "left").join(traffic, ["app", "version"], "left")
    return joined.select(
        "app", "version", "model_id", "path", "status", "active_from",
        F.coalesce("announcements", F.lit(0)).cast("long").alias("announcements"),
        F.coalesce("tagged_rows", F.lit(0)).cast("long").alias("tagged_rows"),
        F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
        "first_scored_at", "last_scored_at",
    )


def redelivered_events(events: DataFrame) -> DataFrame:
    """Events delivered more than once, with their number of copies."""
    copies = events.groupBy("event_id").agg(
        F.min("app").alias("app"),
        F.min("occurred_at").alias("occurred_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return copies.where(F.col("copies") > 1)


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per model (rank error at most n / accuracy)."""
    rows = scored.where((F.col("status") == "ok") & ~F.isnan("score"))
    q = rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", QUANTILES, accuracy).alias("q"),
    )
    names = ["q01", "q25", "q50", "q75", "q99"]
    return q.select("model_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def score_drift_by_day(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per model version and UTC day of event
    time, to watch the score distribution move before labels arrive."""
    rows = scored.where((F.col("status") == "ok") & ~F.isnan("score"))
    q = rows.groupBy("model_id", event_day(F.col("occurred_at")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", QUANTILES, accuracy).alias("q"),
    )
    names = ["q01", "q25", "q50", "q75", "q99"]
    return q.select("model_id", "event_day", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def label_balance_by_day(events: DataFrame) -> DataFrame:
    """Per app and UTC day of event time, how the labels split: positives,
    negatives, other values and unlabelled rows, and the share of positives
    among +1/-1 labels.  A shift here changes every model's accuracy."""
    label = F.col("label")
    per_day = events.groupBy("app", event_day(F.col("occurred_at")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(label == 1).alias("positives"),
        _count_if(label == -1).alias("negatives"),
        _count_if(label.isNotNull() & ~label.isin(1, -1)).alias("other_labels"),
        _count_if(label.isNull()).alias("unlabelled"),
    )
    known = F.col("positives") + F.col("negatives")
    return per_day.select(
        "app", "event_day", "rows", "positives", "negatives", "other_labels", "unlabelled",
        F.when(known > 0, F.col("positives") / known).alias("positive_share"),
    )


def unannounced_models(models: DataFrame, registry: DataFrame, documents: DataFrame) -> DataFrame:
    """Model files that no registry path names, with their load status and
    file time, so the model store can be cleaned up.  A file is matched by its
    exact path, as serving matches it."""
    named = registry.select("path").distinct()
    files = documents.select("path", "modified_at")
    loaded = models.select("path", "status", "kernel")
    orphans = files.join(named, "path", "left_anti")
    return orphans.join(loaded, "path", "left").select("path", "status", "kernel", "modified_at")
