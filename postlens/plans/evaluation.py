"""Jobs that tell what the classifiers are worth: on unseen posts, by platform, by confidence.

Several classifiers are fitted one after the other: each fit is hundreds of Spark jobs, and
the bookkeeping of fits side by side adds up in the Spark driver's memory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.parsing import iso_instant
from postlens.operators import metrics as M
from postlens.operators import training as TR
from postlens.operators.features import CATEGORICAL, NUMERIC, TARGET, VIEW_FEATURES, union_all
from postlens.operators.first_listing import FIRST_DAY_CATEGORICAL, FIRST_DAY_NUMERIC, video_outcomes
from postlens.operators.normalise import readable_trending_rows
from postlens.operators.ranking import materialise
from postlens.operators.repeats import post_units, split_units, count_seen_in_training
from postlens.operators.sampling import stratified_folds
from postlens.operators.trees import read_ensembles, score_with_ensembles
from postlens.plans import training
from postlens.plans.features import SEED, feature_table
from postlens.plans.stored_models import model_table
from postlens.session import new_output_dir, reuse_or_build, spread, table_path
from postlens.sources.feeds import read_feed, read_feeds

BANDS = 10


def evaluate_unseen_posts(spark: SparkSession, folder: str, name: str = training.DEFAULT_MODEL) -> DataFrame:
    """The named classifier on test posts, split by post and split so that repeats stay together.

    Writes each post's unit and its side in both splits next to the trained models.
    """
    posts = training.prepared_rows(spark, folder).withColumnRenamed("split", "by_post")
    posts = posts.join(post_units(read_feeds(spark, folder)), training.KEYS)
    posts, n_units = split_units(posts, training.TEST_SHARE, SEED)
    run = training.run_folder(spark, folder)
    posts = spark.read.parquet(reuse_or_build(spark, f"{run}/units", lambda path: posts.write.parquet(path)))

    def fit(path: str) -> None:
        train = posts.where("by_unit = 'train'")
        TR.pipeline(name, train.count()).fit(train).write().save(path)

    rows = []
    for split in ("by_post", "by_unit"):
        model = training.refit(spark, folder, name) if split == "by_post" else PipelineModel.load(
            reuse_or_build(spark, f"{run}/models/{name}_by_unit", fit, training.MODEL_DONE))
        found = TR.evaluate(TR.predict(model, posts.where(F.col(split) == "test"), training.KEYS + [TARGET]))
        rows.append((split, n_units, found.n, count_seen_in_training(posts, split), found.f1, found.accuracy, found.auc))
    return spark.createDataFrame(rows, "split string, n_units bigint, n_test bigint, n_test_seen bigint, f1 double, accuracy double, auc double")


def compare_platform_models(spark: SparkSession, folder: str, name: str = training.DEFAULT_MODEL) -> DataFrame:
    """One classifier for each platform against the one for all, on the same test posts.

    The platforms' models are fitted one after the other and saved.
    """
    rows = training.prepared_rows(spark, folder)
    by_class = rows.groupBy("platform").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.countDistinct(F.when(F.col("split") == "train", F.col(TARGET))).alias("classes")).collect()  # one row for each platform

    def fit(row) -> tuple[str, PipelineModel]:
        def build(path: str) -> None:
            train = rows.where((F.col("split") == "train") & (F.col("platform") == row.platform))
            TR.pipeline(name, row.n_train).fit(train).write().save(path)

        folder_name = f"{name}_{row.platform.encode().hex()}"
        return row.platform, PipelineModel.load(
            reuse_or_build(spark, f"{training.run_folder(spark, folder)}/models/{folder_name}", build, training.MODEL_DONE))

    own = dict(fit(r) for r in by_class if r.classes == 2)
    test = rows.where("split = 'test'")
    keep = training.KEYS + ["platform", TARGET]
    out = spark.createDataFrame([(r.platform, r.n_posts, r.n_train, r.n_test) for r in by_class],
                                "platform string, n_posts bigint, n_train bigint, n_test bigint")
    scored = [("pooled", TR.predict(training.refit(spark, folder, name), test, keep))]
    predictions = [TR.predict(model, test.where(F.col("platform") == platform), keep) for platform, model in own.items()]
    scored.append(("own", union_all(predictions) if predictions else scored[0][1].limit(0)))
    for side, found in scored:
        found = materialise(found, f"{side}-predictions")
        f1 = M.binary_metrics(M.confusion_counts(found, ["platform"]), ["platform"]).select("platform", F.col("f1").alias(f"{side}_f1"))
        auc = M.roc_auc(found, ["platform"], "p_high").select("platform", F.col("auc").alias(f"{side}_auc"))
        out = out.join(f1, "platform", "left").join(auc, "platform", "left")
    return out.select("platform", "n_posts", "n_train", "n_test", "pooled_f1", "own_f1", "pooled_auc", "own_auc")


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often predictions of each confidence are right, for each stored model and platform."""
    scored = score_with_ensembles(spread(feature_table(spark, folder)), read_ensembles(model_table(spark, folder)), ["platform", TARGET])
    confidence = F.when(F.col("prediction") == 1, F.col("p_high")).otherwise(1 - F.col("p_high"))
    # Bands begin exactly at these bounds; a product of the confidence would miss some by rounding.
    band = sum((F.col("confidence") >= (BANDS + i) / (2 * BANDS)).cast("int") for i in range(1, BANDS))
    return (scored.withColumn("confidence", confidence).withColumn("band", band).groupBy("model", "platform", "band")
            .agg(F.count("*").alias("n_posts"), F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("prediction") == F.col(TARGET)).cast("double")).alias("hit_rate")))


def accuracy_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """For each platform the accuracy that no model can pass that only knows a post before publication.

    Posts alike in all such features but of different class cannot all be predicted right.
    """
    known = [f for f in CATEGORICAL + NUMERIC if f not in VIEW_FEATURES]
    groups = feature_table(spark, folder).groupBy(*known).agg(F.count_if(F.col(TARGET) == 1).alias("high"), F.count_if(F.col(TARGET) == 0).alias("low"))
    size = F.col("high") + F.col("low")
    return groups.groupBy("platform").agg(
        F.sum(size).alias("n_posts"), F.count("*").alias("n_groups"),
        F.sum(F.when(F.least("high", "low") > 0, size).otherwise(0)).alias("n_mixed"),
        (F.sum(F.greatest("high", "low")) / F.sum(size)).alias("ceiling"))


def predict_unseen_platform(spark: SparkSession, folder: str, name: str = training.DEFAULT_MODEL) -> DataFrame:
    """What predictions are worth for a platform that training never saw: each is left out in turn.

    The models do without view counts, as before publication.
    """
    rows = training.prepared_rows(spark, folder)
    numeric = [n for n in NUMERIC if n not in VIEW_FEATURES]
    sizes = {r.platform: r for r in rows.groupBy("platform").agg(
        F.count("*").alias("n"), F.count_if(F.col(TARGET) == 1).alias("high")).collect()}  # one row for each platform
    total, total_high = sum(r.n for r in sizes.values()), sum(r.high for r in sizes.values())

    def test(platform: str) -> tuple:
        size = sizes[platform]
        n_train, high = total - size.n, total_high - size.high
        known = (platform, n_train, size.n, size.high)
        if high in (0, n_train):
            return (*known, None, None, None)

        def fit(path: str) -> None:
            TR.pipeline(name, n_train, numeric).fit(rows.where(F.col("platform") != platform)).write().save(path)

        model = PipelineModel.load(reuse_or_build(
            spark, f"{training.run_folder(spark, folder)}/models/{name}_without_{platform.encode().hex()}", fit, training.MODEL_DONE))
        found = TR.evaluate(TR.predict(model, rows.where(F.col("platform") == platform), training.KEYS + [TARGET]))
        return (*known, found.f1, found.accuracy, found.auc)

    out = [test(platform) for platform in sorted(sizes)]
    return spark.createDataFrame(out, "platform string, n_train bigint, n_test bigint, n_high bigint, f1 double, accuracy double, auc double")


def _dated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """YouTube posts with a readable publication time, and the first day of its quarter (UTC)."""
    feeds = read_feeds(spark, folder)
    times = [feeds[table].select(F.lit(feed).alias("feed"), "rec_no", iso_instant(F.col(column)).alias("at"))
             for table, feed, column in (("yt_videos", "youtube", "published_at"), ("yt_trending", "youtube_trending", "publish_time"))]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86400).cast("int"))
    dated = union_all(times).where("at IS NOT NULL").select("feed", "rec_no", F.trunc(day, "quarter").alias("quarter"))
    return feature_table(spark, folder).join(dated, training.KEYS)


def backtest_over_time(spark: SparkSession, folder: str, name: str = training.DEFAULT_MODEL) -> DataFrame:
    """Train on the past, test on each next quarter: with a model of its own, and with the first one."""
    run = training.run_folder(spark, folder)
    posts = spark.read.parquet(reuse_or_build(spark, f"{run}/dated", lambda path: _dated_posts(spark, folder).write.parquet(path)))
    sizes = posts.groupBy("quarter").agg(F.count("*").alias("n"), F.count_if(F.col(TARGET) == 1).alias("high")).orderBy("quarter").collect()
    listed, n_before, high_before = [], 0, 0  # one row for each quarter
    for size in sizes:
        if 0 < high_before < n_before:
            listed.append((size.quarter, n_before, size.n))
        n_before, high_before = n_before + size.n, high_before + size.high

    def model_of(task: tuple) -> PipelineModel:
        quarter, n_train, _ = task

        def fit(path: str) -> None:
            TR.pipeline(name, n_train).fit(posts.where(F.col("quarter") < F.lit(quarter))).write().save(path)

        return PipelineModel.load(reuse_or_build(spark, f"{run}/models/{name}_before_{quarter}", fit, training.MODEL_DONE))

    def test(task: tuple, model: PipelineModel) -> TR.Evaluation:
        return TR.evaluate(TR.predict(model, posts.where(F.col("quarter") == F.lit(task[0])), training.KEYS + [TARGET]))

    models = [model_of(task) for task in listed]
    own = [test(task, model) for task, model in zip(listed, models)]
    aged = own[:1] + [test(task, models[0]) for task in listed[1:]]
    out = [(*task, new.f1, new.auc, old.f1, old.auc) for task, new, old in zip(listed, own, aged)]
    return spark.createDataFrame(out, "quarter date, n_train bigint, n_test bigint, f1 double, auc double, aged_f1 double, aged_auc double")


def forecast_from_first_listing(spark: SparkSession, folder: str, output: str | None = None,
                                name: str = training.DEFAULT_MODEL, folds: int = 5) -> DataFrame:
    """From a trending video's first day on the lists: will it end up HIGH?

    Each video is predicted by a model fitted on the other folds.  Under ``output`` are
    written the ``forecasts``, their ``metrics`` and a ``model`` of all videos, for new listings.
    """
    out = output or new_output_dir(spark, "first_listing")
    trending = read_feed(spark, table_path(folder, "yt_trending"), "yt_trending")
    videos = materialise(stratified_folds(video_outcomes(readable_trending_rows(trending)), k=folds, seed=SEED, keys=["video_id"]), "listed-videos")
    keep = ["video_id", "first_date", "last_date", "final_score", TARGET]

    def fit(rows: DataFrame) -> PipelineModel:
        return TR.pipeline(name, rows.count(), FIRST_DAY_NUMERIC, FIRST_DAY_CATEGORICAL).fit(rows)

    classes = {(r.fold, r[TARGET]) for r in videos.select("fold", TARGET).distinct().collect()}

    def forecast(fold: int) -> DataFrame:
        held, others = videos.where(F.col("fold") == fold), {c for f, c in classes if f != fold}
        if len(others) == 2:
            return TR.predict(fit(videos.where(F.col("fold") != fold)), held, keep)
        # With one class or none to learn from, that class (or neither) is the forecast.
        p_high = float(others.pop()) if others else 0.5
        return held.select(*keep, F.lit(p_high).alias("p_high"), F.lit(int(p_high > 0.5)).alias("prediction"))

    union_all([forecast(fold) for fold in range(folds)]).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    found = TR.evaluate(forecasts)
    spark.createDataFrame([(found.n, found.f1, found.accuracy, found.auc)], "n bigint, f1 double, accuracy double, auc double").write.parquet(f"{out}/metrics")
    if len({c for _, c in classes}) == 2:
        fit(videos).write().save(f"{out}/model")
    return forecasts.select(*keep, "p_high", "prediction")
