"""One final prediction per event, from the version with the best record so far.

A version's record for a day is its accuracy over all days before it, so an event's own
day never decides who answers it.  Records are a small table per application and day.
Each event looks up its day's ranking and takes the first version that was announced and
has its inputs; only that version scores the event again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelserve.operators.accuracy import event_day
from modelserve.operators.joins import join_small, spread
from modelserve.operators.scoring import classify, feature_value, is_hit, score_attached


def daily_records(classified: DataFrame) -> DataFrame:
    """Per model version and UTC day of arrival on which it classified events: its
    counted rows and successes of all days before, and their ratio (-1 without rows)."""
    counted = F.col("label").isNotNull()
    days = classified.groupBy(
        "app", "version", "model_id", event_day(F.col("received_at")).alias("arrival_day")
    ).agg(
        F.count_if(counted).alias("events"),
        F.count_if(counted & is_hit(F.col("label"), F.col("prediction"))).alias("successes"),
    )
    earlier = Window.partitionBy("model_id").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    records = days.select(
        "app", "version", "model_id", "arrival_day",
        F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("events"),
        F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("successes"),
    )
    ratio = F.when(F.col("events") > 0, F.col("successes") / F.col("events")).otherwise(-1.0)
    return records.withColumn("accuracy", ratio)


def best_predictions(events: DataFrame, served: DataFrame, classified: DataFrame) -> DataFrame:
    """Each event row that some version classified, its colours included, with the best
    version's prediction.

    The highest accuracy on earlier days wins; ties go to more counted rows, then to the
    higher version.  Versions without a record come last, the higher version first.
    """
    versions = served.select("model_id", "active_from", "input_fields", "output_scale", "output_offset")
    place = F.struct(
        "accuracy", "events", "version", "model_id", "active_from", "input_fields", "output_scale", "output_offset"
    )
    rankings = (
        join_small(daily_records(classified), versions, "model_id")
        .groupBy(F.col("app").alias("_app"), "arrival_day")
        .agg(F.sort_array(F.collect_list(place), asc=False).alias("ranked"))
        .checkpoint()  # read twice below, and all events are scored for it
    )

    def could_answer(v: Column) -> Column:
        has_inputs = F.forall(v["input_fields"], lambda f: feature_value(f).isNotNull())
        return (v["active_from"] <= F.col("received_at")) & has_inputs

    same_day = (F.col("app") == F.col("_app")) & (event_day(F.col("received_at")) == F.col("arrival_day"))
    ranked = join_small(spread(events), rankings, same_day, row_bytes=F.size("ranked").cast("long") * 200)
    best = F.get(F.filter("ranked", could_answer), F.lit(0))
    chosen = ranked.withColumn("best", best).where(F.col("best").isNotNull()).select(
        "event_id", "app", "received_at", "label", "r", "g", "b",
        "best.version", "best.model_id", "best.output_scale", "best.output_offset",
        F.lit("ok").alias("status"),
    )
    return classify(score_attached(chosen, served))


def serve_best_version(events: DataFrame, served: DataFrame, classified: DataFrame) -> DataFrame:
    """The rows of :func:`best_predictions` without colours and scores."""
    return best_predictions(events, served, classified).select(
        "event_id", "app", "received_at", "label", "version", "model_id", "prediction"
    )
