"""Persistence model: will a series still be on the board tomorrow?

Features are point-in-time: every column comes from the series' own rows up to
that row (the history's series window), reduced to the last row of each UTC
day, so appending later days never changes an existing feature row.  Labels
keep "not observed" apart from "gone": a day whose market was not collected the
next day has an unknown (NULL) label and is left out of training.

Models are MLlib pipelines; the forest in them is grown by ``forest``.  Preprocessing is fitted on training rows only:
numeric columns are filled with their exact training median and standardised;
categories (blank counts as missing) are filled with the training mode and
one-hot encoded, unseen values becoming all zeros.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions import exact_quantiles, share
from rankflow.functions.frames import side_by_side
from rankflow.operators.forest import grow_forest
from rankflow.operators.prepare import HISTORY_SQL, SERIES
from rankflow.sources.tables import work_dir

NUMERIC_FEATURES = [
    "trending_rank", "previous_rank", "rank_movement", "observations_so_far", "hours_trending_so_far",
    "days_trending_so_far", "view_count", "view_growth", "view_velocity", "like_velocity", "comment_velocity",
    "engagement_rate", "engagement_movement", "channel_subscriber_count", "channel_view_count",
    "channel_video_count", "regions_trending_today", "cross_region_today",
]
CATEGORICAL_FEATURES = ["category_name", "region_code"]
LABEL = "still_trending_tomorrow"
KEY = ["id", "region_code", "fetch_date"]
FEATURE_COLUMNS = ["id", "region_code", "fetch_date", "trending_rank", "previous_rank", "rank_movement",
                   "observations_so_far", "hours_trending_so_far", "days_trending_so_far", "view_count",
                   "view_growth", "view_velocity", "like_velocity", "comment_velocity", "engagement_rate",
                   "engagement_movement", "channel_subscriber_count", "channel_view_count", "channel_video_count",
                   "regions_trending_today", "cross_region_today", "category_name"]


def same_day_reach(hist: DataFrame) -> DataFrame:
    """Distinct markets per video and UTC day, and a 0/1 flag for two or more."""
    return hist.groupBy("id", "fetch_date").agg(F.countDistinct("region_code").alias("regions_trending_today")).select(
        "id", "fetch_date", "regions_trending_today",
        (F.col("regions_trending_today") >= 2).cast("int").alias("cross_region_today"))


def persistence_features(hist: DataFrame) -> DataFrame:
    """One feature row per series and UTC day: the day's last row with its past-only momentum."""
    daily = hist.where("is_day_last").select(
        "id", "region_code", "fetch_date", "trending_rank", "previous_rank", "rank_movement",
        F.col("trending_observations").alias("observations_so_far"),
        F.col("hours_since_first").alias("hours_trending_so_far"),
        F.col("days_since_first").alias("days_trending_so_far"), "view_count", "view_growth", "view_velocity",
        "like_velocity", "comment_velocity", "engagement_rate", "engagement_movement", "channel_subscriber_count",
        "channel_view_count", "channel_video_count",
        F.coalesce("category_name", F.lit("Unknown")).alias("category_name"))
    return daily.join(same_day_reach(hist), ["id", "fetch_date"], "left").select(*FEATURE_COLUMNS)


def next_day_label(hist: DataFrame) -> DataFrame:
    """Per series and day: 1 if seen the next UTC day, 0 if not while its market was collected, else NULL."""
    days = hist.where("is_day_last").select(*SERIES, "fetch_date")
    w = Window.partitionBy(*SERIES).orderBy("fetch_date")
    days = days.withColumn("_next", F.lead("fetch_date").over(w))
    collected = hist.select("region_code", F.col("fetch_date").alias("_collected")).distinct()
    out = days.join(collected, (days["region_code"] == collected["region_code"])
                    & (collected["_collected"] == F.date_add(days["fetch_date"], 1)), "left").select(
        days["id"], days["region_code"], days["fetch_date"], days["_next"], collected["_collected"])
    label = (F.when(F.col("_next") == F.date_add("fetch_date", 1), F.lit(1))
             .when(F.col("_collected").isNotNull(), F.lit(0)))
    return out.select(*SERIES, "fetch_date", label.cast("int").alias(LABEL))


def duplicate_keys(df: DataFrame, key=KEY) -> DataFrame:
    """One row: surplus rows over the key (0 for a one-row-per-key table)."""
    return df.groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_keys"))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features joined one-to-one with known labels; raises on duplicate (series, day) keys."""
    for name, frame in (("features", features), ("labels", labels)):
        extra = duplicate_keys(frame).first()["duplicate_keys"]
        if extra:
            raise ValueError(f"{name} hold {extra} duplicate (series, day) rows")
    return features.join(labels.where(F.col(LABEL).isNotNull()), KEY)


def temporal_split(ds: DataFrame, test_fraction: float = 0.2, purge_days: int = 1) -> DataFrame:
    """Add ``split``: test from the distinct date at index floor(n * (1 - test_fraction)); train ends
    ``purge_days + 1`` days before it; the days between are purged."""
    dates = ds.select("fetch_date").distinct()
    # One row per distinct date: the numbering window covers the calendar, not the rows.
    numbered = dates.withColumn("_i", F.row_number().over(Window.orderBy("fetch_date")) - 1)
    n = dates.agg(F.count(F.lit(1)).alias("_n"))
    cut = numbered.crossJoin(n).where(F.col("_i") == F.floor(F.col("_n") * (1 - test_fraction))).select(
        F.col("fetch_date").alias("_test_start"))
    d = F.col("fetch_date")
    split = (F.when(d >= F.col("_test_start"), "test").when(d <= F.date_sub("_test_start", purge_days + 1), "train")
             .otherwise("purged"))
    return ds.crossJoin(cut).withColumn("split", split).drop("_test_start")


def dataset_profile(labels: DataFrame) -> DataFrame:
    """Per label value: rows and share of known labels, with the date range and duplicate keys."""
    per = labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    known = labels.agg(F.count(LABEL).alias("_known"), F.min("fetch_date").alias("first_date"),
                       F.max("fetch_date").alias("last_date"))
    out = per.crossJoin(known).crossJoin(duplicate_keys(labels))
    return out.select(F.col(LABEL).alias("label"), "rows",
                      F.when(F.col(LABEL).isNotNull(), share("rows", "_known")).alias("share_of_known"),
                      "first_date", "last_date", "duplicate_keys")


def training_profile(features: DataFrame) -> DataFrame:
    """Before training: NULLs per feature, and rows per category and per number of markets.

    Grouping sets count all three sections in one pass over the feature rows.
    """
    sets = ["category_name", "regions_trending_today"]
    counts = features.groupingSets([[sets[0]], [sets[1]], []], *sets).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_rows"),
        # A grouped column is NULL where its set leaves it out, so count through the reach flag, set with it.
        *[F.count_if(F.col(_null_source(c)).isNull()).alias(f"_null_{c}") for c in NUMERIC_FEATURES])
    nulls = [F.struct(F.lit("nulls").alias("section"), F.lit(c).alias("name"), F.col(f"_null_{c}").alias("rows"))
             for c in NUMERIC_FEATURES]

    def value(section: str, c: str) -> Column:
        return F.array(F.struct(F.lit(section).alias("section"), F.col(c).cast("string").alias("name"),
                                F.col("_rows").alias("rows")))

    cells = (F.when(F.col("_set") == 3, F.array(*nulls)).when(F.col("_set") == 1, value("category", sets[0]))
             .otherwise(value("reach", sets[1])))
    # One row per category and per number of markets: small enough for one window.
    total = F.max(F.when(F.col("_set") == 3, F.col("_rows"))).over(Window.partitionBy())
    return counts.select(total.alias("_all"), cells.alias("_cells")).select("_all", F.explode("_cells").alias("c")).select(
        "c.section", "c.name", "c.rows", share("c.rows", "_all", 100.0).alias("pct"))


def _null_source(feature: str) -> str:
    return "cross_region_today" if feature == "regions_trending_today" else feature


def _fill_statement(medians: dict, modes: dict) -> str:
    cols = []
    for c in NUMERIC_FEATURES:
        v = medians.get(c)
        fill = "0.0" if v is None else repr(float(v))
        cols.append(f"coalesce(CAST({c} AS DOUBLE), {fill}) AS _f_{c}")
    for c in CATEGORICAL_FEATURES:
        v = modes.get(c)
        fill = "'Unknown'" if v is None else "'" + str(v).replace("'", "''") + "'"
        cols.append(f"coalesce(nullif(trim({c}), ''), {fill}) AS _f_{c}")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def preprocessing(train: DataFrame) -> list:
    """Pipeline stages fitted on ``train``: exact-median and mode fills, one-hot, scaling, assembly."""
    medians_df = exact_quantiles(
        train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                        for c in NUMERIC_FEATURES])).alias("_x")).select("_x.*"),
        ["feature"], "value", {"median": 0.5})
    medians = {r["feature"]: r["median"] for r in medians_df.collect()}
    modes = {c: train.select(F.when(F.trim(c) != "", F.col(c)).alias(c)).agg(F.mode(c, True)).first()[0]
             for c in CATEGORICAL_FEATURES}
    stages = [SQLTransformer(statement=_fill_statement(medians, modes))]
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=f"_f_{c}", outputCol=f"_i_{c}", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL_FEATURES],
                                outputCols=[f"_o_{c}" for c in CATEGORICAL_FEATURES], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"_f_{c}" for c in NUMERIC_FEATURES], outputCol="_numeric"))
    stages.append(StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=["_scaled"] + [f"_o_{c}" for c in CATEGORICAL_FEATURES],
                                  outputCol="features"))
    return stages


def majority_baseline(train: DataFrame) -> PipelineModel:
    """Always predicts the most frequent training label (constant score, so ROC-AUC 0.5)."""
    majority = train.agg(F.mode(LABEL, True)).first()[0]
    k = float(majority if majority is not None else 0)
    stage = SQLTransformer(statement=f"SELECT *, {k} AS prediction, {k} AS score FROM __THIS__")
    return Pipeline(stages=[stage]).fit(train)


def prepare(train: DataFrame) -> PipelineModel:
    """The fitted steps from training rows to ``features`` and ``_label``; all models of the same rows can share them."""
    return Pipeline(stages=[*preprocessing(train), _label_stage()]).fit(train)


def fit_logistic(train: DataFrame, max_iter: int = 2000, prepared: PipelineModel | None = None) -> PipelineModel:
    """L2 logistic regression on the preprocessed features (penalty scaled to the row count)."""
    n, prepared = train.count(), prepared or prepare(train)
    lr = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=max_iter,
                            regParam=1.0 / max(n, 1), standardization=False)
    return PipelineModel([*prepared.stages, _stored(lr.fit(prepared.transform(train)), train.sparkSession)])


def fit_forest(train: DataFrame, trees: int = 300, depth: int = 15, min_leaf: int = 5, seed: int = 42,
               prepared: PipelineModel | None = None) -> PipelineModel:
    """Random forest of ``trees`` trees, depth ``depth``, leaves of at least ``min_leaf`` rows."""
    prepared = prepared or prepare(train)
    return PipelineModel([*prepared.stages, grow_forest(prepared.transform(train), trees, depth, min_leaf, seed)])


def _stored(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The fitted model, written to the shared folder and read back.

    A model fresh from training keeps a summary that refers to the session.  Once the session has
    observed a metric, Spark cannot send such a model to its tasks; a stored one has no summary.
    """
    path = work_dir(spark, "fitted-model")
    model.write().save(path)
    return LogisticRegressionModel.load(path)


def _label_stage() -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, CAST({LABEL} AS DOUBLE) AS _label FROM __THIS__")


def score(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Apply a fitted model: probability of class 1 as ``score`` and the class at 0.5."""
    out = model.transform(rows)
    if "probability" in out.columns:
        out = out.withColumn("score", vector_to_array("probability")[1])
    out = out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return out.select(*KEY, F.col(LABEL).cast("int").alias("label"), "score", "predicted",
                      F.lit(name).alias("model"))


def evaluate_models(scored: DataFrame) -> DataFrame:
    """Per model: rows, accuracy, precision, recall and F1 of class 1 (0 when undefined), ROC-AUC.

    ROC-AUC is the probability that a random positive scores above a random
    negative, ties counting one half (NULL for a single-class test set); MLlib
    computes it with a distributed sort over distinct scores (``numBins=0``).
    """
    y, p = F.col("label"), F.col("predicted")
    counts = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))
    precision = F.coalesce(share("tp", F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(share("tp", F.col("tp") + F.col("fn")), F.lit(0.0))
    out = counts.select("model", "rows", share(F.col("tp") + F.col("tn"), "rows").alias("accuracy"),
                        precision.alias("precision"), recall.alias("recall"), "tp", "fp", "tn", "fn")
    out = out.withColumn("f1", F.coalesce(share(2 * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall")), F.lit(0.0)))
    spark = scored.sparkSession
    names = [r["model"] for r in counts.select("model").collect()]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0,
                                              metricName="areaUnderROC")

    def auc_of(name: str) -> tuple[str, float | None]:
        rows = scored.where(F.col("model") == name).select(F.col("score").cast("double").alias("score"),
                                                           F.col("label").cast("double").alias("label"))
        classes = rows.agg(F.countDistinct("label")).first()[0]
        return name, float(evaluator.evaluate(rows)) if classes == 2 else None

    auc = spark.createDataFrame(side_by_side(spark, auc_of, names), "model string, roc_auc double")
    return out.join(auc, "model", "left").select("model", "rows", "accuracy", "precision", "recall", "f1",
                                                   "roc_auc")


def select_model(results: DataFrame, baseline: str = "baseline") -> str | None:
    """The best non-baseline model by F1, then ROC-AUC."""
    best = results.where(F.col("model") != baseline).orderBy(
        F.col("f1").desc(), F.col("roc_auc").desc_nulls_last(), "model").first()
    return best["model"] if best else None


def classification_report(scored: DataFrame) -> DataFrame:
    """Confusion counts and per-class precision, recall, F1 and support, with macro and weighted means."""
    y, p = F.col("label"), F.col("predicted")
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))

    def metrics(label, hit, false_pos, false_neg, support):
        prec = F.coalesce(share(hit, hit + false_pos), F.lit(0.0))
        rec = F.coalesce(share(hit, hit + false_neg), F.lit(0.0))
        f1 = F.coalesce(share(2 * prec * rec, prec + rec), F.lit(0.0))
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("long").alias("support"))

    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    per_class = c.select("*", metrics("0", tn, fn, fp, tn + fp).alias("_c0"),
                         metrics("1", tp, fp, fn, tp + fn).alias("_c1"))
    total = F.col("_c0.support") + F.col("_c1.support")

    def avg(label, w0, w1, denom):
        return F.struct(F.lit(label).alias("label"),
                        *[F.try_divide(F.col(f"_c0.{m}") * w0 + F.col(f"_c1.{m}") * w1, denom).alias(m)
                          for m in ("precision", "recall", "f1")], total.cast("long").alias("support"))

    rows = per_class.select("tp", "fp", "tn", "fn", F.explode(F.array(
        "_c0", "_c1", avg("macro avg", F.lit(1.0), F.lit(1.0), F.lit(2.0)),
        avg("weighted avg", F.col("_c0.support"), F.col("_c1.support"), total))).alias("_r"))
    return rows.select("_r.label", "_r.precision", "_r.recall", "_r.f1", "_r.support", "tp", "fp", "tn", "fn")


def feature_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Names of the expanded feature vector (scaled numerics, then one-hot categories)."""
    out = model.transform(sample.limit(1))
    attrs = out.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    named = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    names = [n for _, n in named]
    numeric = {f"_scaled_{i}": c for i, c in enumerate(NUMERIC_FEATURES)}
    clean = []
    for n in names:
        n = numeric.get(n, n)
        for c in CATEGORICAL_FEATURES:
            n = n.replace(f"_o_{c}_", f"{c}=")
        clean.append(n)
    width = len(model.stages[-1].importances)
    return clean if len(clean) >= width else [f"feature_{i}" for i in range(width)]


def feature_importance(model: PipelineModel, sample: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest impurity importances of the forest, by expanded feature name."""
    forest = model.stages[-1]
    names = feature_names(model, sample)
    rows = sorted(zip(names, forest.importances), key=lambda t: (-t[1], t[0]))[:k]
    spark = sample.sparkSession
    data = [(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)]
    return spark.createDataFrame(data, "position int, feature string, importance double")


def score_latest(features: DataFrame, latest: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the newest day's feature rows; join to every series' latest state (older series NULL)."""
    newest = features.agg(F.max("fetch_date").alias("_newest"))
    today = features.join(newest, F.col("fetch_date") == F.col("_newest"), "left_semi")
    today = today.withColumn(LABEL, F.lit(None).cast("int"))
    scored = score(model, today, "selected").select(
        *SERIES, F.col("score").alias("probability"), F.col("predicted").alias("predicted_class"))
    return latest.select(*SERIES, F.col("fetch_timestamp").alias("last_seen"), "trending_rank").join(
        scored, SERIES, "left").select(*SERIES, "last_seen", "predicted_class", "probability", "trending_rank")


def persistence_watchlist(scored: DataFrame, top: int = 6, bottom: int = 4) -> DataFrame:
    """Most and least likely to stay (a series in both lists appears once, as head), with overall figures."""
    rows = scored.where(F.col("probability").isNotNull())
    head = rows.orderBy(F.col("probability").desc(), F.col("trending_rank").asc_nulls_last(), "id",
                        "region_code").limit(top).withColumn("list", F.lit("head"))
    tail = rows.orderBy(F.col("probability").asc(), F.col("trending_rank").desc_nulls_last(), "id",
                        "region_code").limit(bottom).withColumn("list", F.lit("tail"))
    tail = tail.join(head.select(*SERIES), SERIES, "left_anti")
    stats = rows.agg(F.count(F.lit(1)).alias("scored"), F.median("probability").alias("median_probability"),
                     F.avg(F.col("predicted_class").cast("double")).alias("share_predicted_stay"))
    return head.unionByName(tail).crossJoin(stats).select(
        "list", *SERIES, "probability", "scored", "median_probability", "share_predicted_stay")


# DuckDB statements used by the test suite as oracles.
PERSISTENCE_FEATURES_SQL = HISTORY_SQL + """
, reach AS (SELECT id, fetch_date, count(DISTINCT region_code) AS regions_trending_today FROM hist GROUP BY ALL)
SELECT h.id, h.region_code, h.fetch_date, trending_rank, previous_rank, rank_movement,
  CAST(trending_observations AS INT) AS observations_so_far, hours_since_first AS hours_trending_so_far,
  days_since_first AS days_trending_so_far, view_count, view_growth, view_velocity, like_velocity, comment_velocity,
  engagement_rate, engagement_movement, channel_subscriber_count, channel_view_count, channel_video_count,
  regions_trending_today, CAST(regions_trending_today >= 2 AS INT) AS cross_region_today,
  coalesce(category_name, 'Unknown') AS category_name
FROM hist h JOIN reach r ON r.id = h.id AND r.fetch_date = h.fetch_date WHERE is_day_last
"""

NEXT_DAY_LABEL_CTE = HISTORY_SQL + """
, d AS (SELECT DISTINCT id, region_code, fetch_date FROM hist),
m AS (SELECT DISTINCT region_code, fetch_date FROM hist),
labels AS (
  SELECT d.id, d.region_code, d.fetch_date,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM d d2 WHERE d2.id = d.id AND d2.region_code = d.region_code
                           AND d2.fetch_date = d.fetch_date + 1) THEN 1
              WHEN EXISTS (SELECT 1 FROM m WHERE m.region_code = d.region_code AND m.fetch_date = d.fetch_date + 1)
              THEN 0 END AS INT) AS still_trending_tomorrow
  FROM d)
"""

NEXT_DAY_LABEL_SQL = NEXT_DAY_LABEL_CTE + "SELECT * FROM labels"

TEMPORAL_SPLIT_SQL = NEXT_DAY_LABEL_CTE + """
, k AS (SELECT * FROM labels WHERE still_trending_tomorrow IS NOT NULL),
dd AS (SELECT fetch_date, row_number() OVER (ORDER BY fetch_date) - 1 AS i FROM (SELECT DISTINCT fetch_date FROM k)),
cut AS (SELECT fetch_date AS t FROM dd WHERE i = (SELECT floor(count(*) * 0.8) FROM dd))
SELECT id, region_code, fetch_date,
  CASE WHEN fetch_date >= t THEN 'test' WHEN fetch_date <= t - 2 THEN 'train' ELSE 'purged' END AS split
FROM k, cut
"""

DATASET_PROFILE_SQL = NEXT_DAY_LABEL_CTE + """
SELECT still_trending_tomorrow AS label, count(*) AS rows,
  CASE WHEN still_trending_tomorrow IS NOT NULL
       THEN count(*) / (SELECT count(still_trending_tomorrow) FROM labels)::DOUBLE END AS share_of_known,
  (SELECT min(fetch_date) FROM labels) AS first_date, (SELECT max(fetch_date) FROM labels) AS last_date,
  (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM labels GROUP BY id, region_code, fetch_date))
    AS duplicate_keys
FROM labels GROUP BY still_trending_tomorrow
"""

TRAINING_PROFILE_SQL = "WITH f AS (" + PERSISTENCE_FEATURES_SQL + """),
c AS (SELECT """ + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in NUMERIC_FEATURES) + """ FROM f),
r AS (SELECT 'nulls' AS section, name, rows FROM (UNPIVOT c ON COLUMNS(*) INTO NAME name VALUE rows)
      UNION ALL SELECT 'category', category_name, count(*) FROM f GROUP BY category_name
      UNION ALL SELECT 'reach', CAST(regions_trending_today AS VARCHAR), count(*) FROM f GROUP BY regions_trending_today)
SELECT section, name, rows, rows * 100.0 / (SELECT count(*) FROM f) AS pct FROM r
"""
