"""A plain-Python model of the serving semantics, for checking the Spark jobs.

Row by row with pandas, NumPy and ElementTree; written independently of the
library so that both have to agree.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import numpy as np
import pandas as pd

FIELDS = {"G": "g", "R": "r", "B": "b"}


def version_from_path(line: str):
    path = line.strip(" \t\r\n")
    name = path.rsplit("/", 1)[-1]
    stem = name.split(".", 1)[0].rstrip("_")
    token = stem.rsplit("_", 1)[-1]
    if re.fullmatch(r"[0-9]+", token) and int(token) < 2**31:
        return int(token)
    return None


def registry(ann: pd.DataFrame) -> pd.DataFrame:
    a = ann.copy()
    a["path"] = a["line"].str.strip(" \t\r\n")
    a["version"] = a["line"].map(version_from_path)
    a = a[a["version"].notna()].copy()
    a["version"] = a["version"].astype(int)
    a = a.sort_values(["app", "version", "received_at", "path"])
    first = a.groupby(["app", "version"], as_index=False).first()
    first["model_id"] = first["app"] + "_" + first["version"].astype(str)
    return first.rename(columns={"received_at": "active_from"})[
        ["app", "version", "model_id", "path", "active_from"]
    ]


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [c for c in el if _local(c.tag) == name] if el is not None else []


def parse_model(content: str) -> dict:
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return {"status": "invalid"}
    svm = _child(root, "SupportVectorMachineModel")
    if svm is None:
        return {"status": "unsupported"}
    vd = _child(svm, "VectorDictionary")
    fields = [f.get("field") for f in _children(_child(vd, "VectorFields"), "FieldRef")]
    width = len(fields)
    instances = {}
    bad_sparse = False
    for vi in _children(vd, "VectorInstance"):
        sa = _child(vi, "REAL-SparseArray")
        n = int(sa.get("n")) if sa.get("n") else width
        idx_el, ent_el = _child(sa, "Indices"), _child(sa, "REAL-Entries")
        idx = [int(t) for t in (idx_el.text or "").split()] if idx_el is not None else []
        ent = [float(t) for t in (ent_el.text or "").split()] if ent_el is not None else []
        if len(idx) != len(ent) or any(i < 1 or i > n for i in idx):
            bad_sparse = True
        dense = [0.0] * width
        for i, e in zip(idx, ent):
            if 1 <= i <= width:
                dense[i - 1] = e
        instances[vi.get("id")] = dense
    machine = _child(svm, "SupportVectorMachine")
    ids = [s.get("vectorId") for s in _children(_child(machine, "SupportVectors"), "SupportVector")]
    coefs_el = _child(machine, "Coefficients")
    coefs = [float(c.get("value")) for c in _children(coefs_el, "Coefficient")]
    if bad_sparse or any(i not in instances for i in ids) or len(ids) != len(coefs):
        return {"status": "invalid"}
    kernel = None
    params = {}
    for name, code in [("RadialBasisKernelType", "rbf"), ("LinearKernelType", "linear"), ("PolynomialKernelType", "polynomial")]:
        k = _child(svm, name)
        if k is not None:
            kernel = code
            params = {a: float(k.get(a, "1")) for a in ("gamma", "coef0", "degree")}
    lt = _child(svm, "LocalTransformations")
    if (
        svm.get("functionName") != "regression"
        or kernel is None
        or (lt is not None and len(list(lt)) > 0)
        or any(f.upper() not in FIELDS for f in fields)
    ):
        return {"status": "unsupported"}
    scale = offset = None
    for of in _children(_child(svm, "Output"), "OutputField"):
        if of.get("feature") == "transformedValue":
            plus = _child(of, "Apply")
            times = _child(plus, "Apply") if plus is not None else None
            if plus is not None and times is not None:
                offset = float(_child(plus, "Constant").text)
                scale = float(_child(times, "Constant").text)
    return {
        "status": "ok",
        "fields": fields,
        "kernel": kernel,
        "params": params,
        "vectors": np.array([instances[i] for i in ids], dtype=float).reshape(-1, width),
        "coefs": np.array(coefs, dtype=float),
        "intercept": float(coefs_el.get("absoluteValue")),
        "scale": scale,
        "offset": offset,
    }


def score(model: dict, x: np.ndarray) -> tuple[float, float]:
    """intercept + sum_i coefficients[i] * K(x, vectors[i]) for one event, and the
    size of the largest term."""
    p = model["params"]
    v = model["vectors"]
    if model["kernel"] == "rbf":
        k = np.exp(-p["gamma"] * ((v - x) ** 2).sum(axis=1))
    elif model["kernel"] == "linear":
        k = v @ x
    else:
        k = (p["gamma"] * (v @ x) + p["coef0"]) ** p["degree"]
    terms = np.append(model["coefs"] * k, model["intercept"])
    return float(terms.sum()), float(np.abs(terms).max())


def scored_rows(
    events: pd.DataFrame, ann: pd.DataFrame, docs: pd.DataFrame, offline: bool = False
) -> pd.DataFrame:
    """fan-out + attach + score, one row per tagged event; ``offline`` ignores
    announcement times."""
    reg = registry(ann)
    models = {r.path: parse_model(r.content) for r in docs.itertuples()}
    tagged = events.merge(reg, on="app")
    if not offline:
        tagged = tagged[tagged["active_from"] <= tagged["received_at"]].copy()
    statuses, scores, largest = [], [], []
    for row in tagged.itertuples():
        largest.append(None)
        m = models.get(row.path)
        if m is None:
            statuses.append("missing"); scores.append(None); continue
        if m["status"] != "ok":
            statuses.append(m["status"]); scores.append(None); continue
        vals = [getattr(row, FIELDS[f.upper()]) for f in m["fields"]]
        if any(pd.isna(v) for v in vals):
            statuses.append("bad_input"); scores.append(None); continue
        statuses.append("ok")
        value, largest[-1] = score(m, np.array(vals, dtype=float))
        scores.append(value)
    tagged["status"] = statuses
    tagged["largest"] = largest
    tagged["kernel"] = [models.get(path, {}).get("kernel") for path in tagged["path"]]
    tagged["score"] = scores
    return tagged


def close(scores: pd.Series, want: pd.DataFrame) -> bool:
    """Whether scores are right within 1e-9 of the largest term in each."""
    return ((scores - want["score"].astype(float)).abs() <= 1e-9 * want["largest"].astype(float)).all()


def model_accuracy(scored: pd.DataFrame) -> pd.DataFrame:
    ok = scored[(scored["status"] == "ok") & scored["label"].notna()].copy()
    ok["prediction"] = np.where(ok["score"].astype(float) > 0, 1.0, -1.0)
    ok["hit"] = (ok["label"].astype(float) == ok["prediction"]).astype(int)
    out = ok.groupby(["app", "version", "model_id"], as_index=False).agg(
        events=("hit", "size"), successes=("hit", "sum")
    )
    out["accuracy"] = out["successes"] / out["events"]
    return out
