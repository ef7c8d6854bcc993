"""Model jobs: word vectors, document features, classifier tuning, hold-out scoring
and evaluation.

Table read: ``labeled_tweets``. The trainable corpus is the cleaned corpus with
labels 0 and 1 and a token list; it is split 70/30 by a seeded hash of the id. The
models are fitted once per input folder and kept in a model store under the shared
work folder; every job here loads those it uses from there (training only what is missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators import knn
from tweetlens.operators import metrics as M
from tweetlens.operators.cleaning import clean_unlabeled
from tweetlens.operators.corpus import binary_rows
from tweetlens.operators.features import embed_as_array, word_vectors
from tweetlens.operators.models import CLASSIFIERS, ModelSet, fit_or_load, grid_table
from tweetlens.operators.split import train_test_split
from tweetlens.plans.common import cleaned_corpus, tables_dir
from tweetlens.session import read_table, scoped_dir
from tweetlens.streaming.scoring import knn_corpus

TEST_WEIGHT = 0.3
SPLIT_SEED = 42
VALIDATION_SEED = 43

_stores: dict[tuple[str, str], ModelSet] = {}


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """The model store used for the tables of ``data_dir``."""
    return scoped_dir(spark, "models", data_dir)


def trainable_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of the trainable cleaned corpus."""
    rows = binary_rows(cleaned_corpus(spark, data_dir))
    return train_test_split(rows, "id", TEST_WEIGHT, SPLIT_SEED)


def tuning_parallelism(spark: SparkSession) -> int:
    return max(2, min(8, spark.sparkContext.defaultParallelism))


def load_models(spark: SparkSession, folder: str, train: DataFrame,
                classifiers: tuple[str, ...] = CLASSIFIERS) -> ModelSet:
    """Fit-or-load the word vectors and ``classifiers`` of the store at ``folder`` once per application."""
    key = (spark.sparkContext.applicationId, folder)
    known = _stores.get(key)
    if known is None or any(getattr(known, name) is None for name in classifiers):
        wanted = tuple(name for name in CLASSIFIERS if name in classifiers or getattr(known, name, None) is not None)
        _stores[key] = fit_or_load(spark, folder, train, parallelism=tuning_parallelism(spark), classifiers=wanted)
    return _stores[key]


def models_for(spark: SparkSession, data_dir: str, classifiers: tuple[str, ...] = CLASSIFIERS) -> ModelSet:
    """The word vectors and at least ``classifiers`` for the tables of ``data_dir``."""
    train, _ = trainable_split(spark, data_dir)
    return load_models(spark, model_folder(spark, data_dir), train, classifiers)


def word_vectors_for(spark: SparkSession, data_dir: str) -> ModelSet:
    """The models for jobs that only embed texts; no classifier is trained for them."""
    return models_for(spark, data_dir, ())


def fit_or_load_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which models were trained in this run, where they live, and their embedding id."""
    folder = model_folder(spark, data_dir)
    train, _ = trainable_split(spark, data_dir)
    key = (spark.sparkContext.applicationId, folder)
    _stores.pop(key, None)
    return load_models(spark, folder, train).status(spark)


def fit_word2vec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned vocabulary with its 30-dimensional vectors."""
    return word_vectors(word_vectors_for(spark, data_dir).word2vec)


def embed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of every cleaned labelled row with a token list."""
    rows = cleaned_corpus(spark, data_dir).where(F.col("filtered").isNotNull())
    return embed_as_array(word_vectors_for(spark, data_dir).word2vec, rows).select("id", "label", "features")


def train_logreg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning logistic-regression setting, its mean ROC area and its weights."""
    cv = models_for(spark, data_dir, ("logreg",)).logreg
    best = cv.bestModel
    row = (float(best.getRegParam()), bool(best.getFitIntercept()), float(max(cv.avgMetrics)),
           [float(x) for x in best.coefficients.toArray()], float(best.intercept))
    return spark.createDataFrame(
        [row], "reg_param double, fit_intercept boolean, mean_auc double, "
               "coefficients array<double>, intercept double")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning random-forest setting, its mean ROC area and its feature importances."""
    cv = models_for(spark, data_dir, ("forest",)).forest
    best = cv.bestModel
    row = (int(best.getMaxDepth()), int(best.getNumTrees), float(max(cv.avgMetrics)),
           [float(x) for x in best.featureImportances.toArray()])
    return spark.createDataFrame(
        [row], "max_depth int, num_trees int, mean_auc double, importances array<double>")


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid point of both classifiers with its mean cross-validated ROC area."""
    models = models_for(spark, data_dir)
    return grid_table(spark, "logreg", models.logreg).unionByName(
        grid_table(spark, "forest", models.forest))


def score_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probabilities of both classifiers on the test part."""
    _, test = trainable_split(spark, data_dir)
    return models_for(spark, data_dir).score(test).select("id", "label", "lr_score", "rf_score")


def long_scores(scored: DataFrame) -> DataFrame:
    """``model, score, label`` rows from a table with lr_score and rf_score."""
    return scored.select(
        "label",
        F.explode(F.array(
            F.struct(F.lit("logreg").alias("model"), F.col("lr_score").alias("score")),
            F.struct(F.lit("forest").alias("model"), F.col("rf_score").alias("score")),
        )).alias("m"),
    ).select("m.model", "m.score", "label")


def evaluate_with_validation_threshold_job(spark: SparkSession, data_dir: str,
                                           inclusive: bool = False) -> DataFrame:
    """Threshold chosen on a validation half, precision/recall/F1 on the other half."""
    _, test = trainable_split(spark, data_dir)
    validation, final = train_test_split(test, "id", 0.5, VALIDATION_SEED)
    models = models_for(spark, data_dir)
    best = M.threshold_sweep(long_scores(models.score(validation)), group_cols=["model"])
    evaluated = M.evaluate_at_threshold(long_scores(models.score(final)), best,
                                        inclusive=inclusive, group_cols=["model"])
    names = spark.createDataFrame([("logreg",), ("forest",)], "model string")
    return names.join(evaluated, "model", "left").select(
        "model", "threshold", "precision", "recall", "f1")


def approx_score_quantiles_job(spark: SparkSession, data_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles 0.01..0.99 of each model's hold-out probabilities."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    scored = long_scores(score_holdout_job(spark, data_dir))
    quantiles = scored.groupBy("model").agg(
        F.percentile_approx("score", probs, accuracy).alias("values"))
    return quantiles.select(
        "model",
        F.posexplode("values").alias("i", "value"),
    ).select("model", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
             "value")


def score_texts(models: ModelSet, cleaned: DataFrame, lr_threshold: float | None = None) -> DataFrame:
    """Scores and classes for cleaned rows; a null token list gives nulls."""
    has_text = F.col("filtered").isNotNull()
    safe = cleaned.withColumn("__tokens", F.coalesce("filtered", F.array().cast("array<string>")))
    scored = models.score(safe, "__tokens").drop("__tokens")
    threshold = lr_threshold if lr_threshold is not None else models.logreg.bestModel.getThreshold()
    lr = F.when(has_text, F.col("lr_score"))
    rf = F.when(has_text, F.col("rf_score"))
    return scored.withColumn("lr_score", lr).withColumn("rf_score", rf).withColumn(
        "lr_pred", F.when(lr.isNotNull(), (lr > F.lit(threshold)).cast("int"))).withColumn(
        "rf_pred", F.when(rf.isNotNull(), (rf > F.lit(0.5)).cast("int")))



def score_unlabeled_batch_job(spark: SparkSession, data_dir: str,
                              lr_threshold: float | None = None) -> DataFrame:
    """Class-1 probabilities and classes of both classifiers for every text to classify.

    The predictions are written as a table under the work folder and read back.
    """
    models = models_for(spark, data_dir)
    cleaned = clean_unlabeled(read_table(spark, data_dir, "unlabeled_tweets"), "item_id", "text")
    scored = score_texts(models, cleaned, lr_threshold).select(
        F.col("id").alias("item_id"), "lr_score", "lr_pred", "rf_score", "rf_pred")
    path = tables_dir(spark, data_dir) + "/unlabeled_predictions"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holdout_areas_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of both tuned classifiers on the hold-out part, one row per model."""
    scored = long_scores(score_holdout_job(spark, data_dir))
    roc = M.area_under_roc(scored, group_cols=["model"])
    pr = M.area_under_pr(scored, group_cols=["model"])
    return roc.join(pr, "model").select("model", "auc", "auc_pr")


def holdout_roc_points_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of both tuned classifiers on the hold-out part."""
    scored = long_scores(score_holdout_job(spark, data_dir))
    return M.roc_curve_points(scored, group_cols=["model"])


KNN_TEST_WEIGHT = 0.005


def knn_holdout_on_corpus_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hold-out precision/recall/F1 of the k-nearest-neighbour vote on the labelled corpus.

    The trainable corpus is split by the seeded id rule with a 0.5% test side; test
    rows are the queries and training rows with a non-zero vector the neighbours,
    both embedded with the stored word-vector model. Queries whose own vector is zero
    get no prediction and are left out of the counts.
    """
    rows = binary_rows(cleaned_corpus(spark, data_dir))
    train, test = train_test_split(rows, "id", KNN_TEST_WEIGHT, SPLIT_SEED)
    models = word_vectors_for(spark, data_dir)
    corpus = knn_corpus(models, train)
    queries = embed_as_array(models.word2vec, test, "filtered", "vec").select(
        F.col("row_key").alias("query_id"), "vec", "label")
    votes = knn.vote(knn.top_k(queries, corpus, k), queries, "majority", k)
    judged = votes.join(queries.select("query_id", "label"), "query_id").where(
        F.col("prediction").isNotNull())
    counts = M.confusion_counts(judged, "prediction", "label")
    return M.with_precision_recall_f1(counts).select(
        "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def holdout_calibration_by_model_job(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of both tuned classifiers on the hold-out part: per model and
    probability bin (tenths by default), the rows, the mean predicted class-1
    probability and the observed share of positive labels."""
    scored = long_scores(score_holdout_job(spark, data_dir))
    bin_ = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy("model", bin_.alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.avg("score").alias("mean_score"),
             F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))
    )
