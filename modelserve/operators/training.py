"""New linear models trained on an application's labelled events.

Pixel features have 256 values each, so an application's events reduce to at most 131,072
counts of equal (green, red, label), whatever the traffic.  Spark counts them; one task
per application then finds its model from the counts.

The model minimises the mean hinge loss plus a penalty on its weights.  The search keeps
an ellipsoid that is known to hold a best model and halves it through its centre, away
from the loss's slope.  The slope also bounds how far below the centre's loss any model
inside can lie, so the search stops when the best model found is proven good enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = 255
# Weight of the squared weights of a model whose features are scaled to 0..1.
PENALTY = 1e-4
# The loss may exceed the least possible one by this much.
GAP = 1e-3

TRAINED_SCHEMA = "app string, weights array<double>, intercept double, events bigint, successes bigint"


def training_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Rows per ``keys``, green, red and label, over the events fit for training:
    labels of +1 or -1, and both features from 0 to 255."""
    fit = F.col("label").isin(1, -1) & F.col("g").between(0, WHITE) & F.col("r").between(0, WHITE)
    return events.where(fit).groupBy(*keys, "g", "r", "label").agg(F.count(F.lit(1)).alias("n"))


def least_hinge_loss(g: np.ndarray, r: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """(green weight, red weight, intercept) of the model of least loss, within ``GAP``.

    Some best model lies in the first ellipsoid: its weights cost at most the loss of the
    zero model, which is 1, and its intercept puts some row exactly on its margin.
    """
    x = np.column_stack([g / WHITE, r / WHITE, np.ones(len(g))])
    share = n / n.sum()
    signed = label * share
    weight_bound = PENALTY**-0.5
    centre = np.zeros(3)
    shape = np.eye(3) * (weight_bound**2 + (1 + weight_bound * 2**0.5) ** 2)
    best, best_loss, proven = centre, np.inf, -np.inf
    while True:
        short = np.maximum(0, 1 - label * (x @ centre))
        loss = share @ short + PENALTY * centre[:2] @ centre[:2]
        slope = -(signed * (short > 0)) @ x
        slope[:2] += 2 * PENALTY * centre[:2]
        reach = np.sqrt(max(slope @ shape @ slope, 0))
        if loss < best_loss:
            best, best_loss = centre, loss
        proven = max(proven, loss - reach)
        if best_loss - proven <= GAP or reach == 0:
            return best[0] / WHITE, best[1] / WHITE, best[2]
        # The smallest ellipsoid around the half that the slope leaves, in 3 dimensions.
        step = shape @ slope / reach
        centre = centre - step / 4
        shape = 9 / 8 * (shape - np.outer(step, step) / 2)


def trainer(*keys: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The model of one group of counts; no row unless both labels occur."""

    def train(counts: pd.DataFrame) -> pd.DataFrame:
        g, r, label, n = (counts[c].to_numpy(np.int64) for c in ("g", "r", "label", "n"))
        names = [*keys, "weights", "intercept", "events", "successes"]
        if len(np.unique(label)) < 2:
            return pd.DataFrame(columns=names)
        green, red, intercept = least_hinge_loss(g, r, label, n)
        right = (intercept + green * g + red * r > 0) == (label == 1)
        found = [*counts[list(keys)].iloc[0], [green, red], intercept, int(n.sum()), int(n[right].sum())]
        return pd.DataFrame([found], columns=names)

    return train


def retrain_linear_models(events: DataFrame, registry: DataFrame) -> DataFrame:
    """A new linear model per app with events of both labels, as its next version."""
    trained = training_counts(events, "app").groupBy("app").applyInPandas(trainer("app"), TRAINED_SCHEMA)
    highest = registry.groupBy("app").agg(F.max("version").alias("highest"))
    return trained.join(highest, "app", "left").select(
        "app",
        (F.coalesce("highest", F.lit(0)) + 1).alias("version"),
        "weights", "intercept", "events", "successes",
        (F.col("successes") / F.col("events")).alias("accuracy"),
    )


def linear_document(weights: Column, intercept: Column) -> Column:
    """A PMML document of the linear model over (G, R), readable by ``load_models``.

    The weights are its one support vector, with a coefficient of 1.
    """
    fields = "".join(f'<FieldRef field="{f}"/>' for f in ("G", "R"))
    mining = "".join(f'<MiningField name="{f}" usageType="active"/>' for f in ("G", "R"))
    return F.concat(
        F.lit(
            '<?xml version="1.0" encoding="UTF-8"?>\n<PMML xmlns="http://www.dmg.org/PMML-4_2" version="4.2">\n'
            f'<SupportVectorMachineModel functionName="regression">\n<MiningSchema>{mining}'
            '<MiningField name="Y" usageType="predicted"/></MiningSchema>\n'
            '<Output><OutputField name="predicted_Y" feature="predictedValue"/></Output>\n<LinearKernelType/>\n'
            f'<VectorDictionary><VectorFields>{fields}</VectorFields><VectorInstance id="1">'
            '<REAL-SparseArray n="2"><Indices>1 2</Indices><REAL-Entries>'
        ),
        F.array_join(F.transform(weights, lambda w: w.cast("string")), " "),
        F.lit(
            "</REAL-Entries></REAL-SparseArray></VectorInstance></VectorDictionary>\n"
            '<SupportVectorMachine><SupportVectors><SupportVector vectorId="1"/></SupportVectors>'
            '<Coefficients absoluteValue="'
        ),
        intercept.cast("string"),
        F.lit(
            '"><Coefficient value="1"/></Coefficients></SupportVectorMachine>\n'
            "</SupportVectorMachineModel>\n</PMML>\n"
        ),
    )


def publish(models: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write trained models as documents and announcement lines below ``folder``, a new one.

    Returns the stored tables, shaped like the model store and the announcements, to be
    read beside the existing ones, which stay as they are.  Document paths start with
    ``folder``, so they never meet an existing path.
    """
    spark = models.sparkSession
    path = F.concat(F.lit(f"{folder}/models/"), "app", F.lit("/svm_"), F.col("version").cast("string"), F.lit(".pmml"))
    new = models.select(
        "app", path.alias("path"), linear_document(F.col("weights"), F.col("intercept")).alias("content")
    )
    new.select("path", "content", F.current_timestamp().alias("modified_at")).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    # Announced only once every document is stored.
    new.select(F.current_timestamp().alias("received_at"), "app", F.col("path").alias("line")).write.parquet(
        f"{folder}/announcements"
    )
    return documents, spark.read.parquet(f"{folder}/announcements")
