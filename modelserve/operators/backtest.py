"""Whether weekly retraining would have beaten the versions that were announced.

Each week of an application is judged by a model trained on all weeks before it.  Events
are first counted by colour, label and week.  A colour's weekly counts then stay together
in one row and are added up for each week to judge, so no event is copied from week to
week, and a week's model is trained from 131,072 counts at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.config import run_folder
from modelserve.operators.accuracy import event_day
from modelserve.operators.joins import join_small
from modelserve.operators.training import trainer, training_counts

_MODEL_SCHEMA = "app string, week_start date, weights array<double>, intercept double, events bigint, successes bigint"


def week_start(at: Column) -> Column:
    """The Monday that starts a timestamp's week, in UTC."""
    return F.trunc(event_day(at), "week")


def weekly_models(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """A linear model for each (app, week_start) of ``weeks``, trained on the events received
    before that week; none unless these have both labels."""
    by_colour = (
        training_counts(events.withColumn("week", week_start(F.col("received_at"))), "app", "week")
        .groupBy("app", "g", "r", "label")
        .agg(F.collect_list(F.struct("week", "n")).alias("weekly"))
    )
    earlier = F.filter("weekly", lambda w: w["week"] < F.col("week_start"))
    n = F.aggregate(earlier, F.lit(0).cast("long"), lambda total, w: total + w["n"])
    return (
        join_small(by_colour, weeks, "app")
        .select("app", "week_start", "g", "r", "label", n.alias("n"))
        .where("n > 0")
        .groupBy("app", "week_start")
        .applyInPandas(trainer("app", "week_start"), _MODEL_SCHEMA)
    )


def backtest_retraining(events: DataFrame, served: DataFrame) -> DataFrame:
    """Per app and week, right answers of the announced versions and of that week's model.

    ``served`` has one row per event answered, with its colours, label and ``prediction``.
    Both are judged on the rows that are fit for training.
    """
    spark = events.sparkSession
    path = f"{run_folder(spark, 'backtest')}/answers"
    training_counts(
        served.withColumn("week_start", week_start(F.col("received_at"))), "app", "week_start", "prediction"
    ).write.parquet(path)
    answers = spark.read.parquet(path)
    models = weekly_models(events, answers.select("app", "week_start").distinct()).select(
        "app", "week_start", "weights", "intercept", F.col("events").alias("train_events")
    )
    score = F.col("intercept") + F.col("weights")[0] * F.col("g") + F.col("weights")[1] * F.col("r")

    def rows_where(right: Column) -> Column:
        return F.sum(F.when(right, F.col("n")).otherwise(0))

    return (
        answers.join(models, ["app", "week_start"])
        .groupBy("app", "week_start", "weights", "intercept", "train_events")
        .agg(
            F.sum("n").alias("events"),
            rows_where(F.col("label") == F.col("prediction")).alias("served_successes"),
            rows_where((F.col("label") == 1) == (score > 0)).alias("retrained_successes"),
        )
    )
