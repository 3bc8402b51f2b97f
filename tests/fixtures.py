"""Small invented inputs built by the tests: PMML documents, events and
announcements.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def pmml(
    kernel: str = "rbf",
    gamma: float = 0.0005,
    coef0: float = 1.0,
    degree: float = 3.0,
    fields=("G", "R"),
    vectors=None,
    sv_ids=None,
    coefficients=(1.0,),
    intercept: float = 0.0,
    function: str = "regression",
    transformed: tuple[float, float] | None = (2.0, 0.5),
    local_transformations: bool = False,
    crlf: bool = False,
) -> str:
    """A PMML 4.2 support vector regression document.

    ``vectors`` maps an instance id to (indices, entries) of its sparse array.
    """
    vectors = vectors or {"1": ([1, 2], [1.0, 2.0])}
    sv_ids = list(sv_ids) if sv_ids is not None else list(vectors)
    kernels = {
        "rbf": f'<RadialBasisKernelType gamma="{gamma}"/>',
        "linear": "<LinearKernelType/>",
        "polynomial": f'<PolynomialKernelType gamma="{gamma}" coef0="{coef0}" degree="{degree}"/>',
        "sigmoid": f'<SigmoidKernelType gamma="{gamma}" coef0="{coef0}"/>',
    }
    instances = "".join(
        f'<VectorInstance id="{vid}"><REAL-SparseArray n="{len(fields)}">'
        f'<Indices> {" ".join(str(i) for i in idx)}</Indices>'
        f'<REAL-Entries> {" ".join(repr(float(e)) for e in ent)}</REAL-Entries>'
        f"</REAL-SparseArray></VectorInstance>"
        for vid, (idx, ent) in vectors.items()
    )
    output = '<OutputField name="predicted_Y" feature="predictedValue"/>'
    if transformed is not None:
        scale, offset = transformed
        output += (
            '<OutputField name="scaled_Y" feature="transformedValue"><Apply function="+">'
            f'<Apply function="*"><FieldRef field="predicted_Y"/><Constant>{scale}</Constant></Apply>'
            f"<Constant>{offset}</Constant></Apply></OutputField>"
        )
    lt = (
        '<LocalTransformations><DerivedField name="x"><FieldRef field="G"/></DerivedField></LocalTransformations>'
        if local_transformations
        else "<LocalTransformations/>"
    )
    text = (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<PMML xmlns="http://www.dmg.org/PMML-4_2" version="4.2">\n'
        f'<SupportVectorMachineModel functionName="{function}">\n'
        "<MiningSchema>"
        + "".join(f'<MiningField name="{f}" usageType="active"/>' for f in fields)
        + '<MiningField name="Y" usageType="predicted"/></MiningSchema>\n'
        f"<Output>{output}</Output>\n{lt}\n{kernels[kernel]}\n"
        "<VectorDictionary><VectorFields>"
        + "".join(f'<FieldRef field="{f}"/>' for f in fields)
        + f"</VectorFields>{instances}</VectorDictionary>\n"
        "<SupportVectorMachine><SupportVectors>"
        + "".join(f'<SupportVector vectorId="{i}"/>' for i in sv_ids)
        + f'</SupportVectors><Coefficients absoluteValue="{intercept}">'
        + "".join(f'<Coefficient value="{c}"/>' for c in coefficients)
        + "</Coefficients></SupportVectorMachine>\n"
        "</SupportVectorMachineModel>\n</PMML>\n"
    )
    return text.replace("\n", "\r\n") if crlf else text


def dense_vectors(points):
    """Instance ids '1'..'n' for dense points given as (g, r)."""
    return {str(i + 1): ([1, 2], list(p)) for i, p in enumerate(points)}


# The three small models of the test suite, with fields in (G, R) order.
MODEL_RBF = pmml("rbf", gamma=0.0005, vectors=dense_vectors([(40, 200), (200, 40), (120, 120)]),
                 coefficients=(1, -1, -0.25), intercept=-0.05)
MODEL_LINEAR = pmml("linear", vectors=dense_vectors([(10, 30), (30, 10)]),
                    coefficients=(0.0625, -0.0625), intercept=-20.3)
MODEL_POLY = pmml("polynomial", gamma=0.0078125, coef0=1, degree=3,
                  vectors=dense_vectors([(1, 2), (2, 1)]), coefficients=(1, -1), intercept=-0.001)
