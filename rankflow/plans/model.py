"""Persistence-model jobs: dataset, training, evaluation and scoring.

Training writes its artifacts (the three fitted pipelines, the test-set scores
and the metrics) to a fresh model folder under the shared checkpoint folder.
Reports that need a trained model (evaluation, the classification report,
feature importance, scoring) reuse the folder trained for the same archive in
this process and train once when there is none, so a model is fitted once per
archive rather than once per report.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions import week_monday
from rankflow.functions.frames import side_by_side
from rankflow.operators import model as md
from rankflow.operators import prepare as pr
from rankflow.plans.common import load_history
from rankflow.sources.tables import board_entries, ensure_checkpoint_dir, path_exists, shared_root, work_dir

MODEL_NAMES = ("baseline", "logistic", "forest")
# Model folders trained in this process, by shared folder, archive path and archive contents.
_TRAINED: dict[tuple, str] = {}


def _key(spark: SparkSession, base_dir: str) -> tuple:
    """Changes with any change of the archive's snapshots, so a changed archive gets a new model."""
    row = F.xxhash64("snapshot_id", "id", "region_code", "fetch_timestamp", "trending_rank", "statistics")
    state = board_entries(spark, base_dir).agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    return shared_root(spark), base_dir, *state


def model_dir(spark: SparkSession, base_dir: str) -> str:
    """A fresh model folder for ``base_dir`` under the shared folder."""
    key = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:16]
    return work_dir(spark, f"persistence-model-{key}")


def _shared_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history, checkpointed once to the shared folder for jobs that read it several times."""
    ensure_checkpoint_dir(spark)
    return load_history(spark, base_dir).checkpoint(eager=True)


def dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-label training rows with their features and time split."""
    hist = _shared_history(spark, base_dir)
    ds = md.training_set(md.persistence_features(hist), md.next_day_label(hist))
    return md.temporal_split(ds)


def persistence_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.persistence_features(load_history(spark, base_dir))


def next_day_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.next_day_label(load_history(spark, base_dir))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = md.next_day_label(load_history(spark, base_dir)).where(F.col(md.LABEL).isNotNull())
    return md.temporal_split(labels).select("id", "region_code", "fetch_date", "split")


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.dataset_profile(md.next_day_label(load_history(spark, base_dir)))


def training_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per feature, and rows per category and per number of markets."""
    return md.training_profile(md.persistence_features(load_history(spark, base_dir)))


def weekly_backtest(spark: SparkSession, base_dir: str, trees: int = 300, depth: int = 15, min_leaf: int = 5,
                    seed: int = 42, purge_days: int = 1) -> DataFrame:
    """How the forest would have done in use: fitted anew before each week, then held against that week's days.

    A week's model sees only rows dated before its Monday, less ``purge_days``, also for its fill
    values.  A few weeks of the calendar are fitted at once; rows stay in Spark.  Where the training
    rows hold one class only, that class is predicted.
    """
    target = work_dir(spark, "weekly-backtest")
    hist = _shared_history(spark, base_dir)
    md.training_set(md.persistence_features(hist), md.next_day_label(hist)).withColumn(
        "week_start", week_monday("fetch_date")).write.parquet(f"{target}/dataset")
    ds = spark.read.parquet(f"{target}/dataset")

    def fit_week(week: dt.date) -> tuple[dt.date, str, int]:
        train = ds.where(F.col("fetch_date") < F.date_sub(F.lit(week), purge_days))
        n, classes = train.agg(F.count(F.lit(1)), F.countDistinct(md.LABEL)).first()
        if n:
            model = md.majority_baseline(train) if classes == 1 else md.fit_forest(train, trees, depth, min_leaf, seed)
            scores = md.score(model, ds.where(F.col("week_start") == F.lit(week)), week.isoformat())
            scores.write.parquet(f"{target}/scores/{week.isoformat()}")
        return week, week.isoformat(), n

    found = [row["week_start"] for row in ds.select("week_start").distinct().orderBy("week_start").collect()]
    sizes = [size for size in side_by_side(spark, fit_week, found) if size[-1]]
    weeks = spark.createDataFrame(sizes, "week_start date, model string, train_rows long")
    if sizes:
        scored = spark.read.parquet(*[f"{target}/scores/{name}" for _, name, _ in sizes])
    else:
        scored = md.score(md.majority_baseline(ds), ds.limit(0), "")
    positives = scored.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("positives"))
    return weeks.join(md.evaluate_models(scored), "model").join(positives, "model").select(
        "week_start", "train_rows", F.col("rows").alias("test_rows"), "positives", "accuracy", "precision", "recall",
        "f1", "roc_auc")


def train_persistence_model(spark: SparkSession, base_dir: str, trees: int = 300, depth: int = 15,
                            min_leaf: int = 5, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Fit baseline, logistic and forest on the training days; evaluate on the test days; keep the best.

    Writes every fitted pipeline, the test scores, the metrics and the selected
    model's name under ``out_dir`` (default: a fresh model folder).  The
    training table is written once and read back, so the three fits share it
    instead of each recomputing the history.  They run side by side, and the
    features are prepared once for all of them.
    """
    target = out_dir or model_dir(spark, base_dir)
    ensure_checkpoint_dir(spark)
    dataset(spark, base_dir).write.parquet(f"{target}/dataset")
    ds = spark.read.parquet(f"{target}/dataset")
    train = ds.where(F.col("split") == "train")
    test = ds.where(F.col("split") == "test")
    prepared = md.prepare(train)
    fits = {
        "baseline": lambda: md.majority_baseline(train),
        "logistic": lambda: md.fit_logistic(train, prepared=prepared),
        "forest": lambda: md.fit_forest(train, trees, depth, min_leaf, seed, prepared),
    }

    def fit(name: str) -> PipelineModel:
        fitted = fits[name]()
        fitted.write().save(f"{target}/{name}")
        return fitted

    models = dict(zip(fits, side_by_side(spark, fit, fits)))
    scored = None
    for name, fitted in models.items():
        s = md.score(fitted, test, name)
        scored = s if scored is None else scored.unionByName(s)
    scored.write.parquet(f"{target}/test_scores")
    results = md.evaluate_models(spark.read.parquet(f"{target}/test_scores"))
    chosen = md.select_model(results)
    out = results.withColumn("selected", F.col("model") == F.lit(chosen))
    out.write.parquet(f"{target}/metrics")
    _TRAINED[_key(spark, base_dir)] = target
    return spark.read.parquet(f"{target}/metrics").select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc", "selected")


def trained(spark: SparkSession, base_dir: str) -> str:
    """The model folder trained for ``base_dir`` in this process, training first when there is none."""
    target = _TRAINED.get(_key(spark, base_dir))
    if target is None or not path_exists(spark, f"{target}/metrics/_SUCCESS"):
        target = model_dir(spark, base_dir)
        train_persistence_model(spark, base_dir, out_dir=target)
    return target


def selected_name(spark: SparkSession, target: str) -> str:
    row = spark.read.parquet(f"{target}/metrics").where("selected").first()
    if row is None:
        raise ValueError(f"no model is marked as selected in {target}/metrics")
    return row["model"]


def evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-set quality of every persistence model."""
    target = trained(spark, base_dir)
    return md.evaluate_models(spark.read.parquet(f"{target}/test_scores"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix and per-class figures of the selected model on the test days."""
    target = trained(spark, base_dir)
    scores = spark.read.parquet(f"{target}/test_scores")
    return md.classification_report(scores.where(F.col("model") == selected_name(spark, target)))


def feature_importance(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Impurity importances of the fitted forest by expanded feature name."""
    target = trained(spark, base_dir)
    forest = PipelineModel.load(f"{target}/forest")
    sample = spark.read.parquet(f"{target}/dataset")
    return md.feature_importance(forest, sample, k)


def score_latest_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each series is still on the board tomorrow (newest day only)."""
    target = trained(spark, base_dir)
    model = PipelineModel.load(f"{target}/{selected_name(spark, target)}")
    hist = _shared_history(spark, base_dir)
    scored = md.score_latest(md.persistence_features(hist), pr.latest_state(hist), model)
    return scored.select("id", "region_code", "last_seen", "predicted_class", "probability")


def persistence_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    target = trained(spark, base_dir)
    model = PipelineModel.load(f"{target}/{selected_name(spark, target)}")
    hist = _shared_history(spark, base_dir)
    return md.persistence_watchlist(md.score_latest(md.persistence_features(hist), pr.latest_state(hist), model))


__all__ = [
    "persistence_features",
    "next_day_label",
    "temporal_split",
    "dataset_profile",
    "training_profile",
    "weekly_backtest",
    "train_persistence_model",
    "evaluate_models",
    "classification_report",
    "feature_importance",
    "score_latest_board",
    "persistence_watchlist",
]
