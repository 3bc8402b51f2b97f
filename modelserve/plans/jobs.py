"""Batch jobs, one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables as ``<name>.parquet``.
Every job reads whole tables; none samples, caps or filters by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelserve.config import run_folder
from modelserve.functions.paths import version_from_model_id as _version_from_model_id
from modelserve.operators import (
    accuracy,
    backtest,
    bindings,
    calibration,
    changes,
    drift,
    ensembles,
    explanations,
    ordering,
    records,
    registry,
    registry_store,
    reports,
    scoring,
    selection,
    thresholds,
    training,
)
from modelserve.plans import serve
from modelserve.plans.serving import Serving
from modelserve.sources import csv_lines
from modelserve.sources.pmml import MODEL_COLUMNS
from modelserve.sources.pmml import fold_linear_models as _fold_linear_models
from modelserve.sources.tables import Tables

# ------------------------------------------------------------- registry


def version_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each announcement line with its cleaned path and parsed version."""
    return registry.parse_announcements(Tables(spark, data_dir).model_announcements)


def to_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 'add model' message per announcement that carries a version."""
    return registry.to_control_messages(Tables(spark, data_dir).model_announcements)


def active_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry of announced versions per application."""
    return registry.active_versions(Tables(spark, data_dir).model_announcements)


def make_model_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model id of every registered version."""
    return registry.model_ids(active_versions(spark, data_dir))


def version_from_model_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version read back from every registered model id."""
    ids = make_model_id(spark, data_dir)
    return ids.select("model_id", _version_from_model_id(F.col("model_id")).alias("version"))


def latest_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the intervals in which each version was the highest announced."""
    return registry.latest_version_timeline(active_versions(spark, data_dir))


def attach_expected_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected accuracy of every registered version (0.0 when unstated)."""
    t = Tables(spark, data_dir)
    return registry.attach_expected_accuracy(
        registry.active_versions(t.model_announcements), t.accuracy_targets
    )


def invalid_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered versions that cannot score, and why."""
    return reports.invalid_model_report(Serving(spark, data_dir).served)


# --------------------------------------------------------------- models


def fold_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid linear models folded to one weight vector each."""
    return _fold_linear_models(Serving(spark, data_dir).models)


# -------------------------------------------------------------- scoring


def fan_out_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once per version of its app announced by its arrival."""
    t = Tables(spark, data_dir)
    versions = registry.active_versions(t.model_announcements)
    return registry.fan_out_versions(t.pixel_events, versions).select(*scoring.TAGGED_COLUMNS)


def attach_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged events with their model path and scoring status."""
    return scoring.attached_view(Serving(spark, data_dir).attached)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged event's input vector in its model's field order."""
    return scoring.assemble_features(Serving(spark, data_dir).attached)


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged event with its status and score (NULL when unscored)."""
    return Serving(spark, data_dir).scored.select(*scoring.SCORE_COLUMNS)


def evaluate_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's own evaluation per tagged event: models given green and red by position."""
    s = Serving(spark, data_dir)
    rows = scoring.evaluate_with(s.attached, s.served, scoring.green_red_score(s.served))
    return rows.select("event_id", "model_id", "result")


def _score_kernel(spark: SparkSession, data_dir: str, kernel: str) -> DataFrame:
    s = Serving(spark, data_dir)
    served = s.served.where((F.col("model_status") == "ok") & (F.col("kernel") == kernel))
    attached = scoring.attach_all_versions(s.events, served)
    scored = scoring.score_attached(attached, served, s.method)
    return scored.select("event_id", "model_id", "score")


def score_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline scores of every event under each valid radial-basis model of its app."""
    return _score_kernel(spark, data_dir, "rbf")


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline scores of every event under each valid linear model of its app."""
    return _score_kernel(spark, data_dir, "linear")


def score_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline scores of every event under each valid polynomial model of its app."""
    return _score_kernel(spark, data_dir, "polynomial")


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's declared second output beside the raw score."""
    scored = Serving(spark, data_dir).scored
    return scoring.drop_unscored(scored).select("event_id", "model_id", "score", "scaled_score")


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows only."""
    scored = Serving(spark, data_dir).scored
    return scoring.drop_unscored(scored).select(*scoring.SCORE_COLUMNS)


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with their predicted class."""
    return Serving(spark, data_dir).classified.select(*scoring.SCORE_COLUMNS, "prediction")


def scoring_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows per model version and status."""
    return reports.scoring_status_summary(Serving(spark, data_dir).attached)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quantiles per model version."""
    return reports.approx_score_quantiles(Serving(spark, data_dir).scored)


# ------------------------------------------------------------- accuracy


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, hits and accuracy per model version."""
    return accuracy.model_accuracy(Serving(spark, data_dir).counted)


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's accuracy after each counted event."""
    return Serving(spark, data_dir).running().select(*accuracy.RUNNING_COLUMNS)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's running error after each counted event."""
    return accuracy.error_rate(Serving(spark, data_dir).running())


def _latest_running(s: Serving) -> DataFrame:
    running = s.running(["app", "version"], choose=lambda tagged: accuracy.keep_latest_version(tagged, s.timeline))
    return accuracy.keep_latest_version(running, s.timeline)


def keep_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-accuracy rows of the app's highest announced version."""
    latest = _latest_running(Serving(spark, data_dir))
    return latest.select(
        "model_id", "app", "version", "event_id", "received_at", "label", "prediction",
        "successes", "events", "accuracy",
    )


def _expected(s: Serving) -> DataFrame:
    return registry.attach_expected_accuracy(s.registry, s.tables.accuracy_targets)


def latest_version_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running error of each app's newest version beside its expected accuracy."""
    s = Serving(spark, data_dir)
    return accuracy.latest_version_error_report(_latest_running(s), _expected(s))


def confusion_matrix_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positives and negatives per model version."""
    return accuracy.confusion_matrix(Serving(spark, data_dir).counted)


def daily_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model version and UTC day of event time."""
    return accuracy.daily_accuracy(Serving(spark, data_dir).counted)


def accuracy_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed accuracy beside expected accuracy, with the gap."""
    s = Serving(spark, data_dir)
    return reports.accuracy_vs_expected(accuracy.model_accuracy(s.counted), _expected(s))


def underperforming_versions(spark: SparkSession, data_dir: str, margin: float = 0.05) -> DataFrame:
    """Versions short of their stated target by more than ``margin``."""
    return reports.underperforming_versions(accuracy_vs_expected(spark, data_dir), margin)


def best_version_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most accurate version of each app."""
    return reports.best_version_per_app(model_accuracy(spark, data_dir))


def version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often pairs of versions of an app predict the same class."""
    return reports.version_agreement(Serving(spark, data_dir).classified)


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's newest scoring version against the one before it."""
    s = Serving(spark, data_dir)
    pairs = reports.newest_two_versions(s.attached).checkpoint()
    attached = reports.of_versions(s.attached, pairs)
    return reports.champion_challenger(scoring.classify(scoring.score_attached(attached, s.served)), pairs)


def daily_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive predictions per model version and day."""
    return reports.daily_positive_rate(Serving(spark, data_dir).classified)


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily score quantiles per model version."""
    return reports.score_drift_by_day(Serving(spark, data_dir).scored)


def label_balance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the labels split per app and day."""
    return reports.label_balance_by_day(Tables(spark, data_dir).pixel_events)


def unannounced_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model files that no announcement names, with their load status."""
    s = Serving(spark, data_dir)
    return reports.unannounced_models(s.models, s.registry, s.tables.model_documents)


def version_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per registered version."""
    s = Serving(spark, data_dir)
    return reports.version_lifecycle(s.served, s.tables.model_announcements, s.attached)


# --------------------------------------------------------------- events


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the accuracy of always answering the more common label."""
    return reports.majority_baseline_accuracy(Tables(spark, data_dir).pixel_events)


def event_quality_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per app, counts of dirty event rows."""
    return reports.event_quality_report(Tables(spark, data_dir).pixel_events, lateness_seconds)


def unserved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, events that arrived before any version was announced."""
    t = Tables(spark, data_dir)
    return reports.unserved_events(t.pixel_events, registry.active_versions(t.model_announcements))


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once."""
    return reports.redelivered_events(Tables(spark, data_dir).pixel_events)


# --------------------------------------------------------- whole job, text


def serve_and_monitor(spark: SparkSession, data_dir: str, app_id: str = "serving") -> DataFrame:
    """Run the whole serving job into a fresh output folder, its text outputs
    in gzip files; returns the accuracy output as typed rows."""
    out = run_folder(spark, "serve_and_monitor")
    result = serve.run_serving_job(
        spark, data_dir, f"{out}/outputs", app_id=f"{app_id}-{out.rsplit('/', 1)[-1]}", compression="gzip"
    )
    return result.running


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and read its three text outputs back."""
    out = run_folder(spark, "write_text")
    serve.run_serving_job(spark, data_dir, f"{out}/outputs", app_id=f"text-{out.rsplit('/', 1)[-1]}")
    return serve.read_outputs(spark, f"{out}/outputs")


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged, predicted and accuracy records in their line formats."""
    s = Serving(spark, data_dir)
    folder = f"{run_folder(spark, 'render_records')}/scored"
    scored = accuracy.score_in_order(s.events, s.served, records.RENDERED_COLUMNS, folder, s.method)
    return records.render_records(scored, accuracy.running_counts(scored, order=("event_id",)))


def route_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified events of versions 1-3 with their route, written one folder per route."""
    routed = records.route_by_version(Serving(spark, data_dir).classified)
    out = f"{run_folder(spark, 'route_by_version')}/routes"
    records.write_routes(routed, out)
    stored = spark.read.schema(routed.schema).parquet(out)
    return stored.select("route", "app", "model_id", "event_id", "r", "g", "prediction")


def keyed_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed time-series values with their comma-separated line."""
    return records.keyed_time_events(Tables(spark, data_dir).timed_values)


def shuffle_events(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The events in a seeded random order, with their position."""
    return ordering.shuffle_events(Tables(spark, data_dir).pixel_events, seed)


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, written to the job folder and read back."""
    out = f"{run_folder(spark, 'load_models')}/models"
    Serving(spark, data_dir).models.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ uploads, registry store


def scan_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines as lists of text fields, headers skipped."""
    return csv_lines.scan_event_csv(Tables(spark, data_dir).event_csv_lines)


def keep_well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV rows with exactly three fields."""
    return csv_lines.keep_well_formed(scan_event_csv(spark, data_dir))


def to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed uploaded rows as typed events (lenient: bad values dropped)."""
    return csv_lines.to_events(Tables(spark, data_dir).event_csv_lines, lenient=True)


def ingest_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded lines into an event table and a quarantine; returns the event table."""
    out = run_folder(spark, "ingest_event_csv")
    events, _ = csv_lines.write_ingest(
        Tables(spark, data_dir).event_csv_lines, f"{out}/events", f"{out}/quarantine"
    )
    return events.select("file_path", "line_no", "app", "g", "r", "label")


def ingest_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded lines and serve them; returns each model's running accuracy over them."""
    lines = Tables(spark, data_dir).event_csv_lines
    return serve.serve_uploads(lines, Serving(spark, data_dir).served, run_folder(spark, "ingest_then_serve"))


def bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that cannot become events, with the reason."""
    _, rejected = csv_lines.ingest_event_csv(Tables(spark, data_dir).event_csv_lines)
    return rejected


def upsert_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all announcement lines into a stored registry (merged twice, to
    show a repeated batch changes nothing); returns the stored registry."""
    root = f"{run_folder(spark, 'upsert_model_registry')}/registry"
    lines = Tables(spark, data_dir).model_announcements
    registry_store.merge_announcements(spark, root, lines, "all-lines")
    stored, _ = registry_store.merge_announcements(spark, root, lines, "all-lines")
    return stored


# ------------------------------------------------ choosing and renewing models


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold that would have classified each version's events best."""
    return thresholds.tune_thresholds(Serving(spark, data_dir).counted)


def serve_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per event, from the version with the best record on earlier days."""
    s = Serving(spark, data_dir)
    return selection.serve_best_version(s.events, s.served, s.classified)


def combine_versions(spark: SparkSession, data_dir: str, held_out_days: int = 7) -> DataFrame:
    """Each app's versions weighed into one prediction, beside the best single version on later days."""
    s = Serving(spark, data_dir)
    return ensembles.combine_versions(ensembles.count_votes(s.events, s.served), held_out_days)


def feature_binding_audit(
    spark: SparkSession, data_dir: str, mappings: dict[str, dict[str, str]] = bindings.LIKELY_BINDINGS
) -> DataFrame:
    """Each version's accuracy under each of the caller's bindings of fields to columns."""
    s = Serving(spark, data_dir)
    return bindings.binding_accuracy(s.events, s.served, mappings)


def feature_shift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved since a version's announcement."""
    return drift.feature_shift_by_version(Tables(spark, data_dir).pixel_events, active_versions(spark, data_dir))


def retrain_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model per app, publish each as the app's next version, and return them."""
    folder = run_folder(spark, "retrain_linear_models")
    trained = training.retrain_linear_models(Tables(spark, data_dir).pixel_events, active_versions(spark, data_dir))
    trained.write.parquet(f"{folder}/trained")
    models = spark.read.parquet(f"{folder}/trained")
    training.publish(models, folder)
    return models


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and week, a model trained on all earlier weeks beside the best announced versions."""
    s = Serving(spark, data_dir)
    return backtest.backtest_retraining(s.events, selection.best_predictions(s.events, s.served, s.classified))


def accuracy_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the stretch of events with the most errors beyond its usual share."""
    return changes.accuracy_change_points(Serving(spark, data_dir).counted_table)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each version's calibration and all scored events with their probability;
    returns the calibration."""
    s = Serving(spark, data_dir)
    folder = run_folder(spark, "calibrate_scores")
    shares = scoring.share_models(s.served)
    counts = calibration.label_counts(s.events, s.served, s.method, shares)
    calibration.calibrate_scores(counts).write.parquet(f"{folder}/calibration")
    blocks = spark.read.parquet(f"{folder}/calibration")
    scored = scoring.drop_unscored(scoring.score_attached(s.attached, s.served, s.method, shares))
    rows = calibration.with_probability(scored.select(*serve.SCORED_COLUMNS), blocks)
    rows.write.parquet(f"{folder}/probabilities")
    return blocks


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score split into the parts its model's inputs contributed."""
    s = Serving(spark, data_dir)
    return explanations.explain_scores(s.attached, s.served)


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the range of colours with the most errors beyond its usual share."""
    return explanations.error_hotspots(Serving(spark, data_dir).counted)
