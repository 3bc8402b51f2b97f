"""Support vector kernels and scores as JVM column expressions.

``score(x) = intercept + sum_i coefficients[i] * K(x, support_vectors[i])``
with ``K`` the radial-basis ``exp(-gamma * |x - v|^2)``, the linear ``x . v``
or the polynomial ``(gamma * x . v + coef0) ^ degree`` kernel.  These forms
run inside Spark's expression engine; they are the definition of a score and
the path used when models are too large to ship to Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, t: acc + t)


def dot(x: Column, v: Column) -> Column:
    return _sum(F.zip_with(x, v, lambda a, b: a * b))


def squared_distance(x: Column, v: Column) -> Column:
    return _sum(F.zip_with(x, v, lambda a, b: (a - b) * (a - b)))


def rbf_kernel(x: Column, v: Column, gamma: Column) -> Column:
    return F.exp(-gamma * squared_distance(x, v))


def linear_kernel(x: Column, v: Column) -> Column:
    return dot(x, v)


def polynomial_kernel(x: Column, v: Column, gamma: Column, coef0: Column, degree: Column) -> Column:
    return F.pow(gamma * dot(x, v) + coef0, degree)


def kernel_score(
    features: Column,
    kernel: Column,
    support_vectors: Column,
    coefficients: Column,
    intercept: Column,
    gamma: Column,
    coef0: Column,
    degree: Column,
) -> Column:
    """The score of one row under the model named by its own columns."""

    def term(v: Column, a: Column) -> Column:
        k = (
            F.when(kernel == "rbf", rbf_kernel(features, v, gamma))
            .when(kernel == "linear", linear_kernel(features, v))
            .when(kernel == "polynomial", polynomial_kernel(features, v, gamma, coef0, degree))
        )
        return a * k

    return intercept + _sum(F.zip_with(support_vectors, coefficients, term))


def folded_linear_score(features: Column, weights: Column, intercept: Column) -> Column:
    """A linear model folded to one weight vector: one dot product per row."""
    return intercept + dot(features, weights)
