"""Load PMML support vector machine documents into a model table.

Each stored document becomes one row.  Parsing is declarative: ``from_xml``
with an explicit schema (unknown elements ignored, malformed XML caught as a
corrupt record), then higher-order functions resolve support vectors by id
and expand sparse arrays to dense vectors in the order of the model's
``VectorFields``.  A document that cannot be served gets a status instead of
failing the load:

* ``invalid`` - not well-formed XML, a support vector naming no vector
  instance, unequal numbers of coefficients and support vectors, or a sparse
  array with an index outside 1..n or unequal index and entry counts;
* ``unsupported`` - not regression, a kernel other than radial basis, linear
  or polynomial, non-empty local transformations, or a vector field other
  than G, R or B;
* ``ok`` - everything needed to score is filled in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.config import checkpoint_root
from modelserve.operators.joins import spread

# The part of a PMML 4.2 document that describes a support vector regression.
PMML_SVM_SCHEMA = """
SupportVectorMachineModel STRUCT<
  _functionName: STRING,
  MiningSchema: STRUCT<MiningField: ARRAY<STRUCT<_name: STRING, _usageType: STRING>>>,
  Output: STRUCT<OutputField: ARRAY<STRUCT<
    _name: STRING, _feature: STRING,
    Apply: STRUCT<_function: STRING, Constant: STRING,
      Apply: STRUCT<_function: STRING, FieldRef: STRUCT<_field: STRING>, Constant: STRING>>>>>,
  LocalTransformations: STRING,
  RadialBasisKernelType: STRUCT<_gamma: DOUBLE>,
  LinearKernelType: STRING,
  PolynomialKernelType: STRUCT<_gamma: DOUBLE, _coef0: DOUBLE, _degree: DOUBLE>,
  VectorDictionary: STRUCT<
    VectorFields: STRUCT<FieldRef: ARRAY<STRUCT<_field: STRING>>>,
    VectorInstance: ARRAY<STRUCT<_id: STRING,
      `REAL-SparseArray`: STRUCT<_n: INT, Indices: STRING, `REAL-Entries`: STRING>>>>,
  SupportVectorMachine: STRUCT<
    SupportVectors: STRUCT<SupportVector: ARRAY<STRUCT<_vectorId: STRING>>>,
    Coefficients: STRUCT<_absoluteValue: DOUBLE, Coefficient: ARRAY<STRUCT<_value: DOUBLE>>>>
>,
_corrupt_record STRING
"""

MODEL_COLUMNS = [
    "path", "status", "input_fields", "target", "kernel", "gamma", "coef0", "degree",
    "support_vectors", "coefficients", "intercept", "output_scale", "output_offset",
]

# Attribute defaults of the PMML kernel elements.
PMML_DEFAULT_GAMMA = 1.0
PMML_DEFAULT_COEF0 = 1.0
PMML_DEFAULT_DEGREE = 1.0
# Default of the intercept (absoluteValue) and of each coefficient value.
PMML_DEFAULT_COEFFICIENT = 0.0


def _field(col: Column, dotted: str) -> Column:
    """Nested struct field by a dotted path."""
    for name in dotted.split("."):
        col = col.getField(name)
    return col


def _materialize(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row.

    Passing the row through a one-element explode stops the optimizer from
    copying an expensive expression into each later expression that reads it.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")


def _tokens(text: Column) -> Column:
    """Whitespace-separated tokens; an empty or blank text gives no tokens."""
    t = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def _parse_instance(inst: Column, width: Column) -> Column:
    """A vector instance as (id, ok, dense) over ``width`` fields."""
    sparse = inst["REAL-SparseArray"]
    n = sparse["_n"]
    idx = F.transform(_tokens(sparse["Indices"]), lambda s: s.try_cast("int"))
    ent = F.transform(_tokens(sparse["REAL-Entries"]), lambda s: s.try_cast("double"))
    ok = (
        sparse.isNotNull()
        & (F.size(idx) == F.size(ent))
        & F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= F.coalesce(n, width)))
        & F.forall(ent, lambda e: e.isNotNull())
    )

    def value_at(j: Column) -> Column:
        pos = F.array_position(idx, j).cast("int")
        return F.coalesce(F.when(pos > 0, F.try_element_at(ent, pos)), F.lit(0.0))

    dense = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), value_at)
    dense = F.when(width > 0, dense).otherwise(F.array().cast("array<double>"))
    return F.struct(inst["_id"].alias("id"), ok.alias("ok"), dense.alias("dense"))


def load_models(documents: DataFrame) -> DataFrame:
    """The model table: one row per document, with a serving status."""
    # Parse each document once.
    doc = F.from_xml(
        F.col("content"),
        PMML_SVM_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    parsed = _materialize(spread(documents).select("path", doc.alias("doc")))
    svm = F.col("doc.SupportVectorMachineModel")
    fields = F.transform(_field(svm, "VectorDictionary.VectorFields.FieldRef"), lambda f: f["_field"])
    width = F.coalesce(F.size(fields), F.lit(0))
    instances = F.transform(
        _field(svm, "VectorDictionary.VectorInstance"), lambda i: _parse_instance(i, width)
    )
    sv_ids = F.transform(
        _field(svm, "SupportVectorMachine.SupportVectors.SupportVector"), lambda s: s["_vectorId"]
    )
    resolved = F.transform(
        F.col("sv_ids"),
        lambda vid: F.try_element_at(F.filter(F.col("instances"), lambda i: i["id"] == vid), F.lit(1)),
    )
    coefficients = F.transform(
        _field(svm, "SupportVectorMachine.Coefficients.Coefficient"),
        lambda c: F.coalesce(c["_value"], F.lit(PMML_DEFAULT_COEFFICIENT)),
    )
    staged = parsed.select(
        "path",
        F.col("doc._corrupt_record").isNotNull().alias("corrupt"),
        svm.isNull().alias("no_svm"),
        svm["_functionName"].alias("function_name"),
        fields.alias("input_fields"),
        instances.alias("instances"),
        sv_ids.alias("sv_ids"),
        coefficients.alias("coefficients"),
        F.coalesce(
            _field(svm, "SupportVectorMachine.Coefficients._absoluteValue"), F.lit(PMML_DEFAULT_COEFFICIENT)
        ).alias("intercept"),
        svm["LocalTransformations"].alias("local_transformations"),
        svm["RadialBasisKernelType"].alias("rbf"),
        svm["LinearKernelType"].alias("linear"),
        svm["PolynomialKernelType"].alias("poly"),
        F.element_at(
            F.filter(
                _field(svm, "MiningSchema.MiningField"),
                lambda m: F.lower(m["_usageType"]).isin("predicted", "target"),
            ),
            1,
        )["_name"].alias("target"),
        F.try_element_at(
            F.filter(
                _field(svm, "Output.OutputField"),
                lambda o: (o["_feature"] == "transformedValue")
                & (_field(o, "Apply._function") == "+")
                & (_field(o, "Apply.Apply._function") == "*")
                & _field(o, "Apply.Apply.FieldRef").isNotNull(),
            ),
            F.lit(1),
        ).alias("rescale"),
    )
    staged = _materialize(staged).withColumn("resolved", resolved)
    staged = _materialize(staged)

    invalid = (
        F.col("corrupt")
        | (~F.col("no_svm") & (
            F.col("sv_ids").isNull()
            | F.col("coefficients").isNull()
            | F.exists("resolved", lambda r: r.isNull())
            | (F.size("coefficients") != F.size("sv_ids"))
            | F.exists("instances", lambda i: ~i["ok"])
        ))
    )
    kernel = (
        F.when(F.col("rbf").isNotNull(), F.lit("rbf"))
        .when(F.col("linear").isNotNull(), F.lit("linear"))
        .when(F.col("poly").isNotNull(), F.lit("polynomial"))
    )
    unsupported = (
        F.col("no_svm")
        | (F.coalesce(F.col("function_name"), F.lit("")) != "regression")
        | kernel.isNull()
        | (F.coalesce(F.trim(F.col("local_transformations")), F.lit("")) != "")
        | (F.size("input_fields") < 1)
        | F.exists("input_fields", lambda f: ~F.upper(f).isin("G", "R", "B"))
    )
    status = F.when(invalid, "invalid").when(unsupported, "unsupported").otherwise("ok")
    ok = F.col("status") == "ok"

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    result = staged.withColumn("status", status).withColumn("kernel", kernel)
    return result.select(
        "path",
        "status",
        keep(F.col("input_fields")).alias("input_fields"),
        keep(F.col("target")).alias("target"),
        keep(F.col("kernel")).alias("kernel"),
        keep(
            F.when(F.col("kernel") == "rbf", F.coalesce(F.col("rbf._gamma"), F.lit(PMML_DEFAULT_GAMMA)))
            .when(F.col("kernel") == "polynomial", F.coalesce(F.col("poly._gamma"), F.lit(PMML_DEFAULT_GAMMA)))
        ).alias("gamma"),
        keep(
            F.when(F.col("kernel") == "polynomial", F.coalesce(F.col("poly._coef0"), F.lit(PMML_DEFAULT_COEF0)))
        ).alias("coef0"),
        keep(
            F.when(F.col("kernel") == "polynomial", F.coalesce(F.col("poly._degree"), F.lit(PMML_DEFAULT_DEGREE)))
        ).alias("degree"),
        keep(F.transform("resolved", lambda r: r["dense"])).alias("support_vectors"),
        keep(F.col("coefficients")).alias("coefficients"),
        keep(F.col("intercept")).alias("intercept"),
        keep(_field(F.col("rescale"), "Apply.Apply.Constant").try_cast("double")).alias("output_scale"),
        keep(_field(F.col("rescale"), "Apply.Constant").try_cast("double")).alias("output_offset"),
    )


def fold_linear_models(models: DataFrame) -> DataFrame:
    """Fold each valid linear model into one weight vector.

    ``weights[j] = sum_i coefficients[i] * support_vectors[i][j]`` so that a
    linear model scores with one dot product per event.
    """
    linear = models.where((F.col("status") == "ok") & (F.col("kernel") == "linear"))
    return linear.select(
        "path",
        "input_fields",
        folded_weights(F.col("support_vectors"), F.col("coefficients"), F.col("input_fields")).alias("weights"),
        "intercept",
    )


def folded_weights(support_vectors: Column, coefficients: Column, input_fields: Column) -> Column:
    def weight(j: Column) -> Column:
        terms = F.zip_with(support_vectors, coefficients, lambda v, a: a * F.element_at(v, j))
        return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    return F.transform(F.sequence(F.lit(1), F.size(input_fields)), weight)


def stored_models(documents: DataFrame) -> DataFrame:
    """The model table of ``documents``, parsed once and kept as a checkpoint."""
    checkpoint_root(documents.sparkSession)
    return load_models(documents).checkpoint(eager=True)
