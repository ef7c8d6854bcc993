"""Classifier tuning, scoring and the fit-or-load model store.

Logistic regression and a random forest are tuned by k-fold cross-validation on
ROC area (MLlib ``CrossValidator``), fits running in parallel threads; one forest per
fold serves all grid points. Folds
come from a seeded hash of the row id, so repeats of an id share a fold and reruns
give the same folds. The winner is refitted on all training rows.

The model store keeps, under one folder, the Word2Vec model and both tuned
classifiers in MLlib's own format, each classifier filed under the uid of the
word-vector model it was trained on. A classifier built on another embedding is
therefore missing for the current one and is retrained.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.features import embed, fit_word2vec
from tweetlens.session import commit_folder, delete_path, latest_child, path_exists, scratch_path

LOGREG_GRID = [(reg, icpt) for reg in (0.0, 0.01, 0.1) for icpt in (True, False)]
FOREST_GRID = [(depth, trees) for depth in (5, 10) for trees in (5, 10, 20, 30)]
NUM_FOLDS = 5
SEED = 42
CLASSIFIERS = ("logreg", "forest")


def with_folds(df: DataFrame, id_col: str = "id", num_folds: int = NUM_FOLDS,
               seed: int = SEED) -> DataFrame:
    """Add an integer ``fold`` in [0, num_folds) from a seeded hash of the id."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)),
                                        F.lit(num_folds)).cast("int"))


class ConcurrentCrossValidator(CrossValidator):
    """MLlib's cross-validation with the fits of all folds in one queue.

    MLlib finishes a fold before it starts the next one, and so waits for each fold's slowest
    fit. Folds, averages and the winner are the same here. With a fair scheduler each fold has
    a pool of its own.
    """

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        areas = self._areas(dataset)
        averages = areas.mean(axis=0)
        winner = self.getEstimator().fit(dataset, self.getEstimatorParamMaps()[int(averages.argmax())])
        return self._copyValues(CrossValidatorModel(
            winner, averages.tolist(), stdMetrics=areas.std(axis=0).tolist()))

    def _areas(self, dataset: DataFrame) -> np.ndarray:
        """The evaluator's measure of each fold (rows) and grid point (columns)."""
        spark, estimator, evaluator = dataset.sparkSession, self.getEstimator(), self.getEvaluator()
        grid, folds = self.getEstimatorParamMaps(), self._kFold(dataset)

        def measure(job: tuple[int, int]) -> float:
            point, fold = job
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"fold-{fold}")
            train, validation = folds[fold]
            return evaluator.evaluate(estimator.fit(train, grid[point]).transform(validation))

        # Large settings tend to come last in a grid; they start first and so end in time.
        jobs = [(point, fold) for point in reversed(range(len(grid))) for fold in range(len(folds))]
        with ThreadPoolExecutor(max_workers=self.getParallelism()) as pool:
            measured = dict(zip(jobs, pool.map(inheritable_thread_target(spark)(measure), jobs)))
        return np.array([[measured[point, fold] for point in range(len(grid))] for fold in range(len(folds))])


class ForestCrossValidator(ConcurrentCrossValidator):
    """Cross-validation that grows one forest per fold for the whole grid.

    The trees of a forest are grown independently and level by level, so the first trees of the
    largest forest, cut at a smaller depth, are a smaller forest. Every grid point is measured
    on every fold; only the winner is grown again, on all rows.
    """

    def _areas(self, dataset: DataFrame) -> np.ndarray:
        spark, estimator, evaluator = dataset.sparkSession, self.getEstimator(), self.getEvaluator()
        folds = self._kFold(dataset)
        grid = [(point[estimator.maxDepth], point[estimator.numTrees]) for point in self.getEstimatorParamMaps()]
        largest = {estimator.maxDepth: max(d for d, _ in grid), estimator.numTrees: max(n for _, n in grid)}

        def measure(fold: int) -> list[float]:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"fold-{fold}")
            train, validation = folds[fold]
            scored = with_forest_scores(estimator.fit(train, largest), validation, grid).select("label", "scores").persist()
            try:
                return [evaluator.evaluate(scored.select("label", F.col("scores")[point].alias("score")),
                                           {evaluator.rawPredictionCol: "score"}) for point in range(len(grid))]
            finally:
                scored.unpersist()

        with ThreadPoolExecutor(max_workers=self.getParallelism()) as pool:
            return np.array(list(pool.map(inheritable_thread_target(spark)(measure), range(len(folds)))))


def _cut_tree(nodes: pd.DataFrame, depth: int) -> tuple[np.ndarray, ...]:
    """A tree of MLlib's saved node table, cut at ``depth``: per node the feature, the threshold,
    the two children (a leaf's are itself) and the share of class 1.

    As in MLlib, two leaves that predict the same class are merged into their parent.
    """
    nodes = nodes.sort_values("id")
    children = nodes[["leftChild", "rightChild"]].to_numpy(np.int64)
    stats = np.stack(nodes["impurityStats"].to_numpy())
    predicted, own = nodes["prediction"].to_numpy(), np.arange(len(nodes))
    leaf, levels = children[:, 0] < 0, [np.zeros(1, np.int64)]
    for _ in range(depth):
        level = levels[-1]
        levels.append(children[level[~leaf[level]]].ravel())
    leaf[levels.pop()] = True
    for level in reversed(levels):
        inner = level[~leaf[level]]
        left, right = children[inner].T
        leaf[inner[leaf[left] & leaf[right] & (predicted[left] == predicted[right])]] = True
    children[leaf] = own[leaf, None]
    thresholds = np.array([t[0] if len(t) else 0.0 for t in nodes["threshold"]])
    return np.maximum(nodes["feature"].to_numpy(), 0), thresholds, children, stats[:, 1] / stats.sum(axis=1)


def with_forest_scores(forest: RandomForestClassificationModel, rows: DataFrame,
                       grid: list[tuple[int, int]]) -> DataFrame:
    """Add ``scores``: for each (depth, trees) of ``grid`` the class-1 probability by the first
    ``trees`` trees of a binary forest on continuous features, cut at ``depth``."""
    spark = rows.sparkSession
    path = scratch_path(spark, "forests")
    forest.write().save(path)
    node = F.col("nodeData")
    saved = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["prediction"].alias("prediction"), node["impurityStats"].alias("impurityStats"),
        node["leftChild"].alias("leftChild"), node["rightChild"].alias("rightChild"),
        node["split"]["featureIndex"].alias("feature"), node["split"]["leftCategoriesOrThreshold"].alias("threshold")).toPandas()
    delete_path(spark, path)
    trees = [nodes for _, nodes in saved.groupby("treeID")]
    cut = {depth: [_cut_tree(nodes, depth) for nodes in trees] for depth, _ in grid}

    @F.pandas_udf("array<double>")
    def scores(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()) if len(features) else np.zeros((0, 1))
        every, out = np.arange(len(x)), np.zeros((len(x), len(grid)))
        for depth, parts in cut.items():
            total = np.zeros(len(x))
            for n, (feature, threshold, children, share) in enumerate(parts, 1):
                at = np.zeros(len(x), np.int64)
                for _ in range(depth):
                    at = children[at, (x[every, feature[at]] > threshold[at]).astype(np.int64)]
                total += share[at]
                if (depth, n) in grid:
                    out[:, grid.index((depth, n))] = total / n
        return pd.Series(list(out))

    return rows.withColumn("scores", scores(vector_to_array("features")))


def _cross_validate(estimator, param_maps, train: DataFrame, parallelism: int, num_folds: int, seed: int,
                    validator: type[ConcurrentCrossValidator] = ConcurrentCrossValidator) -> CrossValidatorModel:
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    cv = validator(
        estimator=estimator, estimatorParamMaps=param_maps, evaluator=evaluator,
        numFolds=num_folds, foldCol="fold", parallelism=parallelism, seed=seed)
    label = F.col("label").cast("double").alias("label")
    kept = [label if c == "label" else c for c in train.columns if c in ("id", "label", "features", "weight")]
    return cv.fit(with_folds(train.select(*kept), num_folds=num_folds, seed=seed))


def train_logreg(train: DataFrame, grid=LOGREG_GRID, num_folds: int = NUM_FOLDS,
                 parallelism: int = 4, seed: int = SEED) -> CrossValidatorModel:
    """Tune L2 logistic regression (standardised, 100 iterations, tolerance 1e-6).

    A column ``weight`` in ``train``, if any, tells how much each row counts.
    """
    lr = LogisticRegression(maxIter=100, tol=1e-6, standardization=True, elasticNetParam=0.0,
                            family="binomial")
    if "weight" in train.columns:
        lr = lr.setWeightCol("weight")
    maps = [{lr.regParam: reg, lr.fitIntercept: icpt} for reg, icpt in grid]
    return _cross_validate(lr, maps, train, parallelism, num_folds, seed)


def train_forest(train: DataFrame, grid=FOREST_GRID, num_folds: int = NUM_FOLDS,
                 parallelism: int = 4, seed: int = SEED) -> CrossValidatorModel:
    """Tune a random forest (Gini, 32 bins, bootstrap, automatic feature subsets).

    Each row's current tree node is cached between levels (checkpointed every ten
    levels to the session's checkpoint folder), which spares re-walking deep trees.
    """
    rf = RandomForestClassifier(impurity="gini", maxBins=32, bootstrap=True,
                                featureSubsetStrategy="auto", seed=seed,
                                cacheNodeIds=True, checkpointInterval=10)
    maps = [{rf.maxDepth: depth, rf.numTrees: trees} for depth, trees in grid]
    return _cross_validate(rf, maps, train, parallelism, num_folds, seed, ForestCrossValidator)


def grid_table(spark: SparkSession, name: str, cv: CrossValidatorModel) -> DataFrame:
    """One row per grid point: model, parameters, mean ROC area and the winner flag."""
    rows = []
    metrics = list(cv.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    for i, (pmap, auc) in enumerate(zip(cv.getEstimatorParamMaps(), metrics)):
        p = {param.name: value for param, value in pmap.items()}
        rows.append((name, p.get("regParam"), p.get("fitIntercept"), p.get("maxDepth"),
                     p.get("numTrees"), float(auc), i == best))
    schema = ("model string, reg_param double, fit_intercept boolean, max_depth int, "
              "num_trees int, mean_auc double, best boolean")
    return spark.createDataFrame(rows, schema)


@dataclass
class ModelSet:
    """The fitted models of one store folder and how each was obtained.

    A classifier that was not asked for is None.
    """

    folder: str
    word2vec: Word2VecModel
    logreg: CrossValidatorModel | None
    forest: CrossValidatorModel | None
    trained: dict = field(default_factory=dict)
    embedding_ids: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)

    def status(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.paths[name], bool(self.trained[name]), self.embedding_ids[name])
                for name in self.paths]
        return spark.createDataFrame(
            rows, "model string, path string, trained boolean, embedding_id string")

    def score(self, df: DataFrame, input_col: str = "filtered", forest: bool = True) -> DataFrame:
        """Add ``lr_score`` (and ``rf_score`` unless ``forest`` is false), the class-1
        probabilities, to rows with a token list."""
        feats = embed(self.word2vec, df, input_col, "__features")
        lr = self.logreg.bestModel
        out = lr.transform(feats, {lr.featuresCol: "__features", lr.probabilityCol: "__lp",
                                   lr.rawPredictionCol: "__lr", lr.predictionCol: "__lpred"})
        out = out.withColumn("lr_score", vector_to_array("__lp")[1]).drop("__lp", "__lr", "__lpred")
        if forest:
            rf = self.forest.bestModel
            out = rf.transform(out, {rf.featuresCol: "__features", rf.probabilityCol: "__rp",
                                     rf.rawPredictionCol: "__rr", rf.predictionCol: "__rpred"})
            out = out.withColumn("rf_score", vector_to_array("__rp")[1]).drop("__rp", "__rr", "__rpred")
        return out.drop("__features")


# Partitioning of the cached training features. Logistic regression runs one small
# Spark job per iteration, so it wants few, large partitions (per-task overhead
# dominates); tree growing does much more work per pass and wants every core busy.
# Both still get one partition per LINEAR_ROWS_PER_PARTITION rows at any size.
LINEAR_ROWS_PER_PARTITION = 200_000
TREE_ROWS_PER_PARTITION = 12_500


def _partitions(n: int, rows_per_partition: int, cap: int) -> int:
    floor = max(1, math.ceil(n / LINEAR_ROWS_PER_PARTITION))
    return max(floor, min(cap, math.ceil(n / rows_per_partition)))


def _save(spark: SparkSession, model, final: str) -> None:
    """Save a model next to ``final`` and commit it there by one rename, so a store
    never holds a half-written model and an existing one is never replaced."""
    parent, _ = final.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_writing-{uuid.uuid4().hex}"
    model.write().save(attempt)
    commit_folder(spark, attempt, final)


def fit_or_load(spark: SparkSession, folder: str, train: DataFrame, parallelism: int = 4,
                seed: int = SEED, word2vec_partitions: int = 1,
                logreg_grid=LOGREG_GRID, forest_grid=FOREST_GRID,
                classifiers: tuple[str, ...] = CLASSIFIERS) -> ModelSet:
    """Load each model from the store ``folder``; train and save the missing ones.

    Of the classifiers only those named in ``classifiers`` are loaded or trained; the word
    vectors always are.

    The store is versioned and append-only: the word-vector model lives in
    ``word2vec/<uid>`` and each classifier in ``<name>/<uid of its word-vector model>``,
    so a classifier built on another embedding is simply not found and is trained,
    and nothing saved earlier is overwritten. ``train`` holds the training rows:
    ``id``, ``label`` (0/1) and ``filtered``. Every model is loaded from its saved
    path before use. ``word2vec_partitions`` is the number of parts in which word vectors
    are learned and then averaged: more parts train faster and give other vectors, so it
    never follows from the size of the data or the cluster.
    """
    trained, paths = {}, {}
    w2v_path = latest_child(spark, f"{folder}/word2vec", marker="metadata")
    trained["word2vec"] = w2v_path is None
    if w2v_path is None:
        fitted = fit_word2vec(train, seed=seed, num_partitions=word2vec_partitions)
        w2v_path = f"{folder}/word2vec/{fitted.uid}"
        _save(spark, fitted, w2v_path)
    w2v = Word2VecModel.load(w2v_path)
    paths["word2vec"] = w2v_path

    trainers = {"logreg": (train_logreg, logreg_grid), "forest": (train_forest, forest_grid)}
    stale = []
    for name in classifiers:
        paths[name] = f"{folder}/{name}/{w2v.uid}"
        trained[name] = not path_exists(spark, f"{paths[name]}/metadata")
        if trained[name]:
            stale.append(name)

    if stale:
        feats = embed(w2v, train).select("id", "label", "features")
        n = feats.count()
        cores = spark.sparkContext.defaultParallelism
        embedded = feats.repartition(_partitions(n, TREE_ROWS_PER_PARTITION, cores)).persist()
        linear = embedded.coalesce(_partitions(n, LINEAR_ROWS_PER_PARTITION, cores))

        def tune(name):
            trainer, grid = trainers[name]
            data = embedded if name == "forest" else linear
            _save(spark, trainer(data, grid=grid, parallelism=parallelism, seed=seed), paths[name])

        # The two searches run side by side: logistic regression is bound by job
        # scheduling (one small job per iteration), the forest by CPU, so together
        # they keep the cluster busier than one after the other.
        with ThreadPoolExecutor(max_workers=len(stale)) as pool:
            for done in [pool.submit(tune, name) for name in stale]:
                done.result()
        embedded.unpersist()

    loaded = {name: CrossValidatorModel.load(paths[name]) for name in classifiers}
    ids = {name: w2v.uid for name in paths}
    return ModelSet(folder, w2v, loaded.get("logreg"), loaded.get("forest"), trained, ids, paths)
