"""Attach each tagged event to its model, build its input vector, score it
and turn the score into a class.

The model table is joined to the registry once (``served_versions``), so an
event is tagged, matched to its model and given a status in a single
broadcast join.  Statuses, in order of precedence:

* ``missing``     - no model document has exactly the registry path;
* ``invalid`` / ``unsupported`` - the model's load status;
* ``bad_input``   - one of the model's input fields is NULL in the event;
* ``ok``          - the event is scored.

Scores are computed either by JVM expressions (:mod:`modelserve.functions.kernels`)
or, for speed, by a vectorised Arrow UDF that receives only a model id and
the three feature columns; the model parameters travel once per executor as
broadcast variables of a bounded size, as many as the models need.  Linear
models are always folded to one weight vector.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.config import model_share_values
from modelserve.functions.kernels import folded_linear_score, kernel_score
from modelserve.operators.joins import fits_broadcast, join_small, spread
from modelserve.sources.pmml import folded_weights

# Model input fields and the event columns that feed them by default.  Callers may
# pass another such binding; the case of field names is ignored.
FIELD_TO_COLUMN = {"G": "g", "R": "r", "B": "b"}

EVENT_COLUMNS = ["event_id", "app", "occurred_at", "received_at", "r", "g", "b", "label"]
TAGGED_COLUMNS = EVENT_COLUMNS + ["version", "model_id"]
ATTACHED_COLUMNS = TAGGED_COLUMNS + ["path", "status"]
SCORE_COLUMNS = ["event_id", "app", "received_at", "label", "version", "model_id", "status", "score"]

# The values of a colour.  A Python worker remembers scores by one or two colours, in tables that
# together take up to so many times 65,536 numbers for every share of the parameters.
COLOURS = 256
REMEMBERED_MODELS = 128

_MODEL_PARAMS = [
    "input_fields", "kernel", "gamma", "coef0", "degree", "support_vectors",
    "coefficients", "intercept", "output_scale", "output_offset", "weights",
]


def feature_value(field: Column, binding: dict[str, str] = FIELD_TO_COLUMN) -> Column:
    """The event column bound to a model field name, as a double; NULL for a
    field the binding does not name."""
    name = F.upper(field)
    value = F.lit(None).cast("double")
    for model_field, column in binding.items():
        value = F.when(name == model_field.upper(), F.col(column).cast("double")).otherwise(value)
    return value


def scoring_status(binding: dict[str, str] = FIELD_TO_COLUMN) -> Column:
    """The status of an event beside a version: its model's, ``bad_input`` or ``ok``."""
    return _status(F.exists("input_fields", lambda f: feature_value(f, binding).isNull()))


def _status(lacks_input: Column) -> Column:
    return (
        F.when(F.col("model_status") != "ok", F.col("model_status"))
        .when(lacks_input, F.lit("bad_input"))
        .otherwise(F.lit("ok"))
    )


def served_versions(registry: DataFrame, models: DataFrame) -> DataFrame:
    """Registry rows with the model whose path equals the registry path.

    ``model_status`` is 'missing' when no document has that path.  Linear
    models carry their folded ``weights``.
    """
    ms = models.withColumnRenamed("status", "model_status")
    joined = join_small(registry, ms, "path", "left", _param_bytes("support_vectors", "coefficients"))
    is_linear = (F.col("model_status") == "ok") & (F.col("kernel") == "linear")
    return joined.select(
        "app", "version", "model_id", "path", "active_from",
        F.coalesce("model_status", F.lit("missing")).alias("model_status"),
        "input_fields", "kernel", "gamma", "coef0", "degree", "support_vectors",
        "coefficients", "intercept", "output_scale", "output_offset",
        F.when(
            is_linear,
            folded_weights(F.col("support_vectors"), F.col("coefficients"), F.col("input_fields")),
        ).alias("weights"),
    )


# Version columns that travel with each tagged row; the model parameters join
# in only where the scoring needs them.
_VERSION_COLUMNS = [
    "version", "model_id", "path", "active_from", "model_status", "input_fields",
    "kernel", "output_scale", "output_offset",
]
_SCORING_PARAMS = ["gamma", "coef0", "degree", "support_vectors", "coefficients", "intercept", "weights"]


def _param_bytes(*arrays: str) -> Column:
    """Estimated bytes of one model's parameters, held in the named array columns."""

    def length(name: str) -> Column:
        return F.greatest(F.coalesce(F.size(name), F.lit(0)), F.lit(0)).cast("long")

    values = F.lit(16)
    for name in arrays:
        width = F.greatest(length("input_fields"), F.lit(1)) if name == "support_vectors" else F.lit(1)
        values = values + length(name) * width
    return values * 8


def _with_params(attached: DataFrame, served: DataFrame) -> DataFrame:
    """Attached rows with their model's scoring parameters."""
    params = served.where(F.col("model_status") == "ok").select(
        F.col("model_id").alias("_p_model_id"), *_SCORING_PARAMS
    )
    sized = served.where(F.col("model_status") == "ok")
    joined = attached.join(
        F.broadcast(params) if fits_broadcast(sized, _param_bytes("support_vectors", "coefficients", "weights")) else params,
        F.col("model_id") == F.col("_p_model_id"),
        "left",
    )
    return joined.drop("_p_model_id")


def _attach(
    events: DataFrame,
    served: DataFrame,
    condition_on_time: bool,
    keep: tuple[str, ...] = (),
    binding: dict[str, str] = FIELD_TO_COLUMN,
    in_place: bool = False,
) -> DataFrame:
    # Which fields a version reads is found once per version, not per event.
    column_of = {field.upper(): column for field, column in binding.items()}
    reads = {f"_reads_{name}": F.exists("input_fields", lambda f: F.upper(f) == name) for name in column_of}
    unbound = F.exists("input_fields", lambda f: ~F.upper(f).isin(list(column_of)))
    versions = served.select(F.col("app").alias("_v_app"), *_VERSION_COLUMNS).withColumns({**reads, "_unbound": unbound})
    cond = F.col("app") == F.col("_v_app")
    if condition_on_time:
        cond = cond & (F.col("active_from") <= F.col("received_at"))
    rows = events.select(*EVENT_COLUMNS, *keep)
    joined = join_small(rows if in_place else spread(rows), versions, cond, "inner")
    lacks_input = F.col("_unbound")
    for name, column in zip(reads, column_of.values(), strict=True):
        lacks_input = lacks_input | (F.col(name) & F.col(column).isNull())
    return joined.withColumn("status", _status(lacks_input)).drop("_v_app", "_unbound", *reads)


def attach_models(
    events: DataFrame,
    served: DataFrame,
    keep: tuple[str, ...] = (),
    binding: dict[str, str] = FIELD_TO_COLUMN,
    in_place: bool = False,
) -> DataFrame:
    """Fan each event out to the versions of its app announced at or before
    its arrival and give each copy its model and scoring status.  ``keep``
    names further event columns to carry along, such as those that
    ``binding`` feeds to the models.  ``in_place`` leaves the events in their
    partitions, where they keep their order if the versions are broadcast.

    Returns the tagged columns, ``path``, ``status`` and the version columns
    scoring reads (input fields, kernel, output rescaling, model status);
    :func:`attached_view` projects them away.
    """
    return _attach(events, served, condition_on_time=True, keep=keep, binding=binding, in_place=in_place)


def attach_all_versions(events: DataFrame, served: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`attach_models` but every version of the app, whatever its
    announcement time: the offline evaluation of an event history.  ``keep``
    names further event columns to carry along."""
    return _attach(events, served, condition_on_time=False, keep=keep)


def attached_view(attached: DataFrame) -> DataFrame:
    return attached.select(*ATTACHED_COLUMNS)


def assemble_features(attached: DataFrame) -> DataFrame:
    """The model's input vector per attached row with status ok or bad_input."""
    rows = attached.where(F.col("status").isin("ok", "bad_input"))
    return rows.select(
        "event_id", "model_id", F.transform("input_fields", lambda f: feature_value(f)).alias("features")
    )


# ---------------------------------------------------------------- scoring


def _expression_score() -> Column:
    features = F.transform("input_fields", lambda f: feature_value(f))
    general = kernel_score(
        features,
        F.col("kernel"),
        F.col("support_vectors"),
        F.col("coefficients"),
        F.col("intercept"),
        F.col("gamma"),
        F.col("coef0"),
        F.col("degree"),
    )
    linear = folded_linear_score(features, F.col("weights"), F.col("intercept"))
    score = F.when(F.col("kernel") == "linear", linear).otherwise(general)
    return F.when(F.col("status") == "ok", score)


def _model_arrays(row) -> dict:
    """One model's parameters as plain NumPy arrays (picklable without this package)."""
    width = len(row["input_fields"])
    return {
        "fields": [f.upper() for f in row["input_fields"]],
        "kernel": row["kernel"],
        "gamma": row["gamma"],
        "coef0": row["coef0"],
        "degree": row["degree"],
        "intercept": row["intercept"],
        "coefficients": np.asarray(row["coefficients"], dtype=np.float64),
        "vectors": np.asarray(row["support_vectors"], dtype=np.float64).reshape(-1, width),
        "weights": None if row["weights"] is None else np.asarray(row["weights"], dtype=np.float64),
    }


def share_models(served: DataFrame) -> list[Broadcast]:
    """The parameters of all models that can score, by model id, in broadcast
    variables of about ``modelserve.broadcast.modelValues`` numbers each.

    The CRC-32 of a model's id tells its share.  Shares are collected one
    after the other, and a Python worker loads only those its rows ask for.
    Beside its models, a share has an empty dictionary, in which each worker
    remembers scores.
    """
    spark = served.sparkSession
    ok = served.where(F.col("model_status") == "ok")
    values = ok.select(
        F.sum(F.size("support_vectors") * F.greatest(F.size("input_fields"), F.lit(1))).alias("n")
    ).first()["n"] or 0
    shares = values // model_share_values(spark) + 1
    share = F.crc32(F.col("model_id").cast("binary")) % F.lit(shares)
    return [
        spark.sparkContext.broadcast(
            (
                {r["model_id"]: _model_arrays(r) for r in ok.where(share == i).select("model_id", *_MODEL_PARAMS).collect()},
                {},
            )
        )
        for i in range(shares)
    ]


def arrow_score(
    shares: list[Broadcast], status: Column | None = None, binding: dict[str, str] = FIELD_TO_COLUMN
) -> Column:
    """Scores of the rows whose status is ok, from the event columns of the binding."""
    ok = (F.col("status") if status is None else status) == "ok"
    return score_column(shares, F.col("model_id"), ok, {field: F.col(c) for field, c in binding.items()})


def score_column(shares: list[Broadcast], model_id: Column, wanted: Column, inputs: dict[str, Column]) -> Column:
    """Scores of the wanted rows by an Arrow UDF of the model id and the columns given
    for the models' fields; NULL for the others.

    Events share colours, so a worker works out a model's score of a colour once and
    looks it up from then on.  An input may also be the same for all of a model's rows, such
    as an average.  Other values are scored row by row."""
    source = {field.upper(): i for i, field in enumerate(inputs)}

    def kernel_scores(m: dict, x: np.ndarray) -> np.ndarray:
        if m["kernel"] == "linear" and m["weights"] is not None:
            return m["intercept"] + x @ m["weights"]
        out = np.empty(len(x))
        step = 2048
        for start in range(0, len(x), step):
            part = x[start : start + step]
            if m["kernel"] == "rbf":
                diff = part[:, None, :] - m["vectors"][None, :, :]
                k = np.exp(-m["gamma"] * np.einsum("ijk,ijk->ij", diff, diff))
            elif m["kernel"] == "linear":
                k = part @ m["vectors"].T
            else:
                k = np.power(m["gamma"] * (part @ m["vectors"].T) + m["coef0"], m["degree"])
            out[start : start + step] = m["intercept"] + k @ m["coefficients"]
        return out

    def remembered_scores(m: dict, x: np.ndarray, free: np.ndarray, table: np.ndarray) -> np.ndarray:
        place = x[:, free].astype(np.int64) @ COLOURS ** np.arange(len(free))
        out = table[place]
        new = np.isnan(out)
        if new.any():
            places, first = np.unique(place[new], return_index=True)
            table[places] = kernel_scores(m, x[new][first])
            out = table[place]
        return out

    def model_scores(name: str, x: np.ndarray) -> np.ndarray:
        models, tables = shares[zlib.crc32(name.encode()) % len(shares)].value
        m = models[name]
        if m["weights"] is not None or x.shape[1] == 0:
            return kernel_scores(m, x)
        colours = (x >= 0) & (x < COLOURS) & (x == np.floor(x))
        fixed = ~colours[0] & (x == x[0]).all(axis=0) & (len(x) > 1)
        free = np.flatnonzero(~fixed)
        key = name, tuple(free), tuple(x[0, fixed])
        if key not in tables:
            size = COLOURS ** len(free)
            if len(free) > 2 or size + sum(map(len, tables.values())) > REMEMBERED_MODELS * COLOURS**2:
                return kernel_scores(m, x)
            tables[key] = np.full(size, np.nan)
        table = tables[key]
        colour = colours[:, free].all(axis=1)
        if colour.all():
            return remembered_scores(m, x, free, table)
        out = np.empty(len(x))
        out[colour] = remembered_scores(m, x[colour], free, table)
        out[~colour] = kernel_scores(m, x[~colour])
        return out

    @F.arrow_udf("double")
    def score_rows(model_id: pa.Array, ok: pa.Array, *values: pa.Array) -> pa.Array:
        cols = [v.to_numpy(zero_copy_only=False) for v in values]
        out = np.full(len(model_id), np.nan)
        wanted = ok.to_numpy(zero_copy_only=False)
        if wanted.any():
            where = np.flatnonzero(wanted)
            ids = model_id.take(pa.array(where)).dictionary_encode()
            codes = ids.indices.to_numpy()
            by_model = np.split(where[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes))[:-1])
            for name, pos in zip(ids.dictionary.to_pylist(), by_model, strict=True):
                fields = shares[zlib.crc32(name.encode()) % len(shares)].value[0][name]["fields"]
                out[pos] = model_scores(name, np.column_stack([cols[source[f]][pos] for f in fields]))
        return pa.array(out, mask=~wanted)  # a score that is not a number stays one

    return score_rows(model_id, F.coalesce(wanted, F.lit(False)), *[c.cast("double") for c in inputs.values()])


def score_attached(
    attached: DataFrame,
    served: DataFrame,
    method: str = "arrow",
    shares: list[Broadcast] | None = None,
) -> DataFrame:
    """Add ``score`` (NULL unless status is ok) and ``scaled_score``.

    ``method`` is 'arrow' (vectorised, the default) or 'expression' (JVM
    only).  A caller that scores again and again gives the ``shares`` of
    :func:`share_models` and destroys them after use.
    """
    if method == "arrow":
        scored = attached.withColumn("score", arrow_score(shares or share_models(served)))
    else:
        scored = _with_params(attached, served).withColumn("score", _expression_score())
        scored = scored.drop(*_SCORING_PARAMS)
    scaled = F.when(
        F.col("output_scale").isNotNull() & F.col("output_offset").isNotNull(),
        F.col("score") * F.col("output_scale") + F.col("output_offset"),
    )
    return scored.withColumn("scaled_score", scaled)


def classify_score(score: Column) -> Column:
    """+1.0 for a positive score, otherwise -1.0 (0, -0 and NaN included)."""
    return F.when(F.isnan(score), F.lit(-1.0)).when(score > 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Rows that got a score; the test is on status, never on the score."""
    return scored.where(F.col("status") == "ok")


def classify(scored: DataFrame) -> DataFrame:
    """Scored rows with their predicted class."""
    return drop_unscored(scored).withColumn("prediction", classify_score(F.col("score")))


def is_hit(label: Column, prediction: Column) -> Column:
    """Whether a label equals the prediction; labels other than +1/-1 never do."""
    return F.coalesce(label.cast("double") == prediction, F.lit(False))


def evaluate_with(attached: DataFrame, served: DataFrame, fn, name: str = "result") -> DataFrame:
    """Apply a caller's evaluation to each attached row.

    ``fn(event, model)`` receives two struct columns - the event (event_id,
    app, occurred_at, received_at, r, g, b, label, version, model_id) and its
    model (status, input_fields, kernel, gamma, coef0, degree,
    support_vectors, coefficients, intercept, output_scale, output_offset) -
    and returns a column, so the caller chooses the features and the output
    shape.  It may wrap a pandas UDF.  The result is added as ``name``.
    """
    rows = _with_params(attached, served)
    event = F.struct(*[F.col(c) for c in TAGGED_COLUMNS])
    model = F.struct(
        F.col("status"),
        *[F.col(c) for c in _MODEL_PARAMS if c != "weights"],
    )
    return rows.withColumn(name, fn(event, model)).drop(*_SCORING_PARAMS)


def green_red_score(served: DataFrame) -> Callable[[Column, Column], Column]:
    """An evaluation for :func:`evaluate_with`: the score of a model with two
    inputs when given (g, r) in this order, whatever its fields are called.
    NULL without a valid model of two inputs or without g or r.

    The evaluation holds the models of ``served`` itself, so none of their
    parameters travel with the events."""
    two_inputs = served.where((F.col("model_status") == "ok") & (F.size("input_fields") == 2))
    shares = share_models(two_inputs.withColumn("input_fields", F.array(F.lit("G"), F.lit("R"))))

    def evaluate(event: Column, model: Column) -> Column:
        usable = (
            model["status"].isin("ok", "bad_input")
            & (F.size(model["input_fields"]) == 2)
            & event["g"].isNotNull()
            & event["r"].isNotNull()
        )
        return score_column(shares, event["model_id"], usable, {"G": event["g"], "R": event["r"]})

    return evaluate
