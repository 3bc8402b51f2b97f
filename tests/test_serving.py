import numpy as np
import pandas as pd
import pytest

from modelserve.plans import jobs
from tests import brute_force


def _pdf(spark, path, name):
    return spark.read.parquet(f"{path}/{name}.parquet").toPandas()


@pytest.fixture(scope="module")
def expected_scores(spark, data_dir):
    return brute_force.scored_rows(
        _pdf(spark, data_dir, "pixel_events"),
        _pdf(spark, data_dir, "model_announcements"),
        _pdf(spark, data_dir, "model_documents"),
    )


def test_model_accuracy_on_dirty_copy_matches_brute_force(spark, odd_dir):
    expected = brute_force.scored_rows(
        _pdf(spark, odd_dir, "pixel_events"),
        _pdf(spark, odd_dir, "model_announcements"),
        _pdf(spark, odd_dir, "model_documents"),
    )
    got = jobs.model_accuracy(spark, odd_dir).toPandas().sort_values("model_id").reset_index(drop=True)
    want = brute_force.model_accuracy(expected).sort_values("model_id").reset_index(drop=True)
    assert list(got["model_id"]) == list(want["model_id"])
    assert list(got["events"]) == list(want["events"])
    assert list(got["successes"]) == list(want["successes"])
    status = jobs.scoring_status_summary(spark, odd_dir).toPandas()
    want_status = expected.groupby(["model_id", "status"]).size().rename("want").reset_index()
    merged = status.merge(want_status, on=["model_id", "status"], how="outer")
    assert (merged["row_count"] == merged["want"]).all()


def test_model_accuracy_matches_brute_force(spark, data_dir, expected_scores):
    got = jobs.model_accuracy(spark, data_dir).toPandas().sort_values("model_id").reset_index(drop=True)
    want = brute_force.model_accuracy(expected_scores).sort_values("model_id").reset_index(drop=True)
    assert list(got["model_id"]) == list(want["model_id"])
    assert list(got["events"]) == list(want["events"])
    assert list(got["successes"]) == list(want["successes"])


def test_status_counts_match_brute_force(spark, data_dir, expected_scores):
    got = jobs.scoring_status_summary(spark, data_dir).toPandas()
    want = expected_scores.groupby(["model_id", "status"]).size().rename("want").reset_index()
    merged = got.merge(want, on=["model_id", "status"], how="outer")
    assert merged["row_count"].notna().all() and merged["want"].notna().all()
    assert (merged["row_count"] == merged["want"]).all()


@pytest.mark.parametrize("method", ["arrow", "expression"])
def test_scores_match_brute_force(spark, data_dir, expected_scores, method):
    from modelserve.plans.serving import Serving

    s = Serving(spark, data_dir, method=method)
    got = s.scored.where("status = 'ok'").select("event_id", "model_id", "score", "received_at").toPandas()
    want = expected_scores[expected_scores["status"] == "ok"]
    key = ["model_id", "event_id", "received_at"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[["model_id", "event_id"]] == want[["model_id", "event_id"]]).all(axis=None)
    assert brute_force.close(got["score"], want)


def test_offline_scores_ignore_announcement_times(spark, data_dir):
    tables = [_pdf(spark, data_dir, name) for name in ("pixel_events", "model_announcements", "model_documents")]
    expected = brute_force.scored_rows(*tables, offline=True)
    expected = expected[expected["status"].isin(["ok", "bad_input"])]
    assert (expected["received_at"] < expected["active_from"]).any()
    key = ["model_id", "event_id"]
    for kernel in ("rbf", "linear", "polynomial"):
        want = expected[expected["kernel"] == kernel].sort_values(key).reset_index(drop=True)
        got = getattr(jobs, f"score_{kernel}")(spark, data_dir).toPandas().sort_values(key).reset_index(drop=True)
        assert len(want) and (got[key] == want[key]).all(axis=None)
        ok = want["status"] == "ok"
        assert got["score"][~ok].isna().all() and brute_force.close(got["score"][ok], want[ok])


def test_error_rate_matches_brute_force(spark, data_dir, expected_scores):
    ok = _classified(expected_scores)
    ok = ok[ok["label"].notna()].sort_values(["model_id", "received_at", "event_id"])
    hits = (ok["label"].astype(float) == ok["prediction"]).astype(int).groupby(ok["model_id"]).cumsum()
    accuracy = hits / (ok.groupby("model_id").cumcount() + 1)
    want = sorted(zip(ok["model_id"], ok["event_id"], accuracy, 1 - accuracy))
    got = jobs.error_rate(spark, data_dir).select("model_id", "event_id", "accuracy", "error").collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("folder_name", ["data_dir", "odd_dir"])
def test_invalid_models_are_reported_with_the_reason(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    status = {r.path: brute_force.parse_model(r.content)["status"] for r in _pdf(spark, folder, "model_documents").itertuples()}
    versions = brute_force.registry(_pdf(spark, folder, "model_announcements"))
    want = {(v.app, v.version, v.model_id, v.path, status.get(v.path, "missing")) for v in versions.itertuples()}
    got = jobs.invalid_model_report(spark, folder).select("app", "version", "model_id", "path", "status").collect()
    assert sorted(map(tuple, got)) == sorted(row for row in want if row[-1] != "ok")
    assert {"missing", "invalid", "unsupported"} <= {row.status for row in got}


@pytest.mark.parametrize("folder_name", ["data_dir", "odd_dir"])
def test_model_table_matches_element_tree_parse(spark, request, folder_name):
    import numpy as np

    from modelserve.sources.pmml import load_models

    folder = request.getfixturevalue(folder_name)
    docs = spark.read.parquet(f"{folder}/model_documents.parquet")
    got = {r.path: r for r in load_models(docs).collect()}
    for row in docs.select("path", "content").collect():
        want = brute_force.parse_model(row.content)
        have = got[row.path]
        assert have.status == want["status"], row.path
        if want["status"] != "ok":
            continue
        assert have.input_fields == want["fields"]
        assert have.kernel == want["kernel"]
        assert have.intercept == pytest.approx(want["intercept"])
        assert np.allclose(np.array(have.coefficients), want["coefs"])
        assert np.allclose(np.array(have.support_vectors).reshape(want["vectors"].shape), want["vectors"])
        if want["kernel"] != "linear":
            assert have.gamma == pytest.approx(want["params"]["gamma"])
        assert (have.output_scale, have.output_offset) == (want["scale"], want["offset"])


def _classified(expected):
    ok = expected[expected["status"] == "ok"].copy()
    ok["prediction"] = np.where(ok["score"].astype(float) > 0, 1.0, -1.0)
    return ok


def test_version_agreement_matches_brute_force(spark, data_dir, expected_scores):
    ok = _classified(expected_scores)[["app", "event_id", "version", "prediction"]].drop_duplicates()
    pairs = ok.merge(ok, on=["app", "event_id"], suffixes=("_a", "_b"))
    pairs = pairs[pairs["version_a"] < pairs["version_b"]]
    pairs["same"] = (pairs["prediction_a"] == pairs["prediction_b"]).astype(int)
    want = pairs.groupby(["app", "version_a", "version_b"]).agg(events=("same", "size"), agree=("same", "sum"))
    got = jobs.version_agreement(spark, data_dir).toPandas().set_index(["app", "version_a", "version_b"])
    assert sorted(got.index) == sorted(want.index)
    assert (got.loc[want.index, "events"].values == want["events"].values).all()
    assert (got.loc[want.index, "agree"].values == want["agree"].values).all()


def test_champion_challenger_matches_brute_force(spark, data_dir, expected_scores):
    ok = _classified(expected_scores)
    got = jobs.champion_challenger(spark, data_dir).toPandas().set_index("app")
    for app, rows in ok.groupby("app"):
        versions = sorted(rows["version"].unique())
        if len(versions) < 2:
            assert app not in got.index
            continue
        champ, chall = versions[-2], versions[-1]
        labelled = rows[rows["label"].notna()]
        a = labelled[labelled["version"] == champ].drop_duplicates("event_id").set_index("event_id")
        b = labelled[labelled["version"] == chall].drop_duplicates("event_id").set_index("event_id")
        both = a.index.intersection(b.index)
        hits_a = int((a.loc[both, "label"].astype(float) == a.loc[both, "prediction"]).sum())
        hits_b = int((b.loc[both, "label"].astype(float) == b.loc[both, "prediction"]).sum())
        row = got.loc[app]
        assert (row["champion_version"], row["challenger_version"]) == (champ, chall)
        assert (row["events"], row["champion_successes"], row["challenger_successes"]) == (len(both), hits_a, hits_b)


def test_approx_quantiles_meet_rank_bound(spark, data_dir, expected_scores):
    ok = expected_scores[expected_scores["status"] == "ok"]
    got = jobs.approx_score_quantiles(spark, data_dir).toPandas().set_index("model_id")
    for model_id, rows in ok.groupby("model_id"):
        scores = np.sort(rows["score"].astype(float).to_numpy())
        n = len(scores)
        assert got.loc[model_id, "n"] == n
        for p, col in [(0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            x = got.loc[model_id, col]
            assert np.isclose(scores, x, rtol=1e-12, atol=1e-12).any()
            below = np.searchsorted(scores, x - 1e-12 * max(1.0, abs(x)), side="left")
            at_most = np.searchsorted(scores, x + 1e-12 * max(1.0, abs(x)), side="right")
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_version_lifecycle_matches_brute_force(spark, data_dir, expected_scores):
    got = jobs.version_lifecycle(spark, data_dir).toPandas().set_index("model_id")
    tagged = expected_scores.groupby("model_id").size()
    scored = expected_scores[expected_scores["status"] == "ok"].groupby("model_id").size()
    for model_id, row in got.iterrows():
        assert row["tagged_rows"] == tagged.get(model_id, 0)
        assert row["scored_rows"] == scored.get(model_id, 0)
        if row["status"] != "ok":
            assert row["scored_rows"] == 0 and pd.isna(row["first_scored_at"])


def test_features_and_rescaled_scores_match_brute_force(spark, data_dir, expected_scores):
    docs = _pdf(spark, data_dir, "model_documents")
    models = {r.path: brute_force.parse_model(r.content) for r in docs.itertuples()}
    feats = jobs.assemble_features(spark, data_dir).toPandas()
    want_rows = expected_scores[expected_scores["status"].isin(["ok", "bad_input"])]
    assert len(feats) == len(want_rows)
    sample = want_rows.drop_duplicates(["event_id", "model_id"]).head(300)
    got = {(r.event_id, r.model_id): r.features for r in feats.itertuples()}
    for r in sample.itertuples():
        m = models[r.path]
        want = [getattr(r, brute_force.FIELDS[f.upper()]) for f in m["fields"]]
        have = got[(r.event_id, r.model_id)]
        assert len(have) == len(want)
        for h, w in zip(have, want):
            assert (pd.isna(h) and pd.isna(w)) or float(h) == float(w)
    rescaled = jobs.rescale_scores(spark, data_dir).toPandas()
    ok = expected_scores[expected_scores["status"] == "ok"]
    assert len(rescaled) == len(ok)
    for r in rescaled.head(300).itertuples():
        m = models[ok[(ok["event_id"] == r.event_id) & (ok["model_id"] == r.model_id)]["path"].iloc[0]]
        if m["scale"] is None:
            assert pd.isna(r.scaled_score)
        else:
            assert r.scaled_score == pytest.approx(r.score * m["scale"] + m["offset"])


def test_derived_reports_match_brute_force(spark, data_dir, expected_scores):
    ok = _classified(expected_scores)
    ok["event_day"] = pd.to_datetime(ok["occurred_at"], utc=True).dt.date
    want = ok.groupby(["model_id", "event_day"]).agg(
        predictions=("prediction", "size"), positives=("prediction", lambda p: int((p == 1.0).sum()))
    )
    got = jobs.daily_positive_rate(spark, data_dir).toPandas().set_index(["model_id", "event_day"])
    assert sorted(got.index) == sorted(want.index)
    assert (got.loc[want.index, "positives"].values == want["positives"].values).all()

    acc = brute_force.model_accuracy(expected_scores)
    best = acc.sort_values(["app", "accuracy", "events", "version"], ascending=[True, False, False, False])
    best = best.drop_duplicates("app").set_index("app")["version"]
    got_best = jobs.best_version_per_app(spark, data_dir).toPandas().set_index("app")["version"]
    assert got_best.sort_index().to_dict() == best.sort_index().to_dict()

    vs = jobs.accuracy_vs_expected(spark, data_dir).toPandas()
    under = set(jobs.underperforming_versions(spark, data_dir).toPandas()["model_id"])
    assert under == set(vs[(vs["expected_accuracy"] > 0) & (vs["accuracy"] < vs["expected_accuracy"] - 0.05)]["model_id"])
    assert (abs(vs["gap"] - (vs["accuracy"] - vs["expected_accuracy"])) < 1e-12).all()


def test_own_evaluation_gives_inputs_by_position(spark, data_dir):
    got = jobs.evaluate_with(spark, data_dir)
    assert got.count() == jobs.attach_models(spark, data_dir).count()
    models = {r.path: r for r in jobs.load_models(spark, data_dir).collect()}
    events = {r.event_id: r for r in spark.read.parquet(f"{data_dir}/pixel_events.parquet").collect()}
    path_of = {r.model_id: r.path for r in jobs.active_versions(spark, data_dir).collect()}
    checked = 0
    for row in got.collect()[::50]:
        model, event = models.get(path_of[row.model_id]), events[row.event_id]
        if model is None or model.status != "ok" or len(model.input_fields) != 2 or None in (event.g, event.r):
            assert row.result is None
            continue
        v, a = np.array(model.support_vectors), np.array(model.coefficients)
        x = np.array([event.g, event.r], dtype=float)
        if model.kernel == "rbf":
            k = np.exp(-model.gamma * ((v - x) ** 2).sum(axis=1))
        elif model.kernel == "linear":
            k = v @ x
        else:
            k = (model.gamma * (v @ x) + model.coef0) ** model.degree
        assert abs(row.result - (model.intercept + a @ k)) <= 1e-9 * max(1.0, abs(a * k).max())
        checked += 1
    assert checked > 50
