"""The application's end-to-end workflows, taking paths as arguments.

* :func:`train_and_evaluate`: read the labelled export (header CSV, by column
  position), quarantine unusable rows, clean, split 70/30 by a seeded id rule,
  fit-or-load the three models, and write hold-out precision/recall/F1 per model.
* :func:`knn_classify_saved_texts`: label every text of a saved CSV by its ten
  nearest labelled neighbours.
* :func:`train_then_stream`: the main entry point: get the models, report hold-out
  metrics, score the live feed into CSV for a set time, stop, compact.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators import metrics as M
from tweetlens.operators.cleaning import clean_labeled, clean_text, drop_empty
from tweetlens.operators.corpus import binary_rows
from tweetlens.operators.knn import PreparedCorpus
from tweetlens.operators.models import ModelSet
from tweetlens.operators.split import train_test_split
from tweetlens.plans.training import SPLIT_SEED, TEST_WEIGHT, load_models, long_scores
from tweetlens.session import commit_folder, path_exists
from tweetlens.sources.compact import compact_csv
from tweetlens.sources.csv import DROP, read_labeled_csv, read_text_csv
from tweetlens.sources.stream import read_table_stream, read_text_stream
from tweetlens.streaming import live, runner
from tweetlens.streaming.scoring import OUTPUT_SCHEMA, BatchScorer, knn_corpus, start_scoring, with_neighbour_votes

OUTPUT_COLUMNS = ["stamp", "text", "lr", "rf", "knn"]


def cleaned_export(spark: SparkSession, export_csv: str, work_folder: str) -> DataFrame:
    """Read the export by position (bad rows quarantined), clean it, write it as a table.

    ``work_folder`` must be new; the quarantine and the cleaned table go inside it.
    """
    rows = read_labeled_csv(spark, export_csv, mode=DROP,
                            quarantine_path=f"{work_folder}/quarantine")
    path = f"{work_folder}/cleaned"
    clean_labeled(rows).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def holdout_metrics(models: ModelSet, test: DataFrame, scores_path: str) -> DataFrame:
    """Per model: test rows, best threshold (chosen on these rows) and precision/recall/F1.

    The evaluation reads the scores several times, so they are written to ``scores_path``,
    a new folder, and every test row is scored once.
    """
    models.score(test).select("label", "lr_score", "rf_score").write.parquet(scores_path)
    scores = test.sparkSession.read.parquet(scores_path)
    evaluated = M.evaluate_holdout(long_scores(scores), group_cols=["model"])
    n = scores.count()
    names = test.sparkSession.createDataFrame([("logreg",), ("forest",)], "model string")
    return names.join(evaluated, "model", "left").select(
        "model", F.lit(n).cast("long").alias("test_rows"), "threshold", "precision", "recall", "f1")


def _train_and_evaluate(spark: SparkSession, export_csv: str, model_folder: str,
                        output_folder: str) -> tuple[DataFrame, DataFrame]:
    run = f"{output_folder}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    cleaned = cleaned_export(spark, export_csv, f"{run}/work")
    train, test = train_test_split(binary_rows(cleaned), "id", TEST_WEIGHT, SPLIT_SEED)
    models = load_models(spark, model_folder, train)
    holdout_metrics(models, test, f"{run}/work/holdout_scores").write.parquet(f"{run}/holdout_metrics")
    return spark.read.parquet(f"{run}/holdout_metrics"), cleaned


def train_and_evaluate(spark: SparkSession, export_csv: str, model_folder: str,
                       output_folder: str) -> DataFrame:
    """Train (or load) the models from the export and write their hold-out metrics.

    Each call writes into its own new sub-folder of ``output_folder`` (the quarantine,
    the cleaned table and the metrics table), so reruns never replace earlier output.
    """
    return _train_and_evaluate(spark, export_csv, model_folder, output_folder)[0]


def neighbour_table(spark: SparkSession, models: ModelSet, cleaned: DataFrame, folder: str) -> DataFrame:
    """Embed and normalise the labelled corpus once per word-vector model, as a table.

    A table already committed for this word-vector model is reused as it is.
    """
    path = f"{folder}/knn_corpus_{models.word2vec.uid}"
    if not path_exists(spark, path):
        attempt = f"{folder}/_writing-{uuid.uuid4().hex}"
        knn_corpus(models, cleaned.where(F.col("label").isin(0, 1))).write.parquet(attempt)
        commit_folder(spark, attempt, path)
    return spark.read.parquet(path)


def knn_classify_saved_texts(spark: SparkSession, texts_csv: str, models: ModelSet,
                             corpus: DataFrame, k: int = 10) -> DataFrame:
    """``text, knn, neighbors_found`` for every non-null text in column 0 of the CSV.

    Of ``models`` only the word vectors are used.
    """
    texts = read_text_csv(spark, texts_csv).where(F.col("text").isNotNull())
    cleaned = clean_text(texts, "text", keep_text=True)
    scored, _ = with_neighbour_votes(models, cleaned, cleaned, corpus, k)
    return scored.select("text", "knn", F.col("neighbors_found").cast("int"))


def score_feed_to_csv(spark: SparkSession, lines: DataFrame, models: ModelSet, corpus: DataFrame,
                      output: str, checkpoint: str, compacted: str, mode: str = "errorifexists",
                      search: str = "exact") -> DataFrame:
    """Score a stream of lines until the input ends; stop; compact.

    ``search`` picks the neighbour search per batch: 'exact' or 'approx'.
    """
    prepared = PreparedCorpus(corpus)
    try:
        runner.await_end(start_scoring(spark, drop_empty(lines.select("value")), models, prepared,
                                       output, checkpoint, search=search))
    finally:
        prepared.release()
    return compact_csv(spark, output, compacted, OUTPUT_SCHEMA, 1, mode, columns=OUTPUT_COLUMNS)


def score_live_feed(spark: SparkSession, source: str, models: ModelSet, corpus: DataFrame,
                    output: str, checkpoint: str, compacted: str, run_seconds: float = 300,
                    source_format: str = "text", mode: str = "errorifexists", search: str = "exact",
                    batch_bytes: int = live.BATCH_BYTES) -> DataFrame:
    """Score the files that arrive in a folder for ``run_seconds``; stop; compact.

    The stream stays open when it has caught up. Every line that has arrived when time is up is
    scored, however short the run; later files wait for the next run with the same checkpoint.
    """
    prepared = PreparedCorpus(corpus)

    def read_lines(paths: list[str]) -> DataFrame:
        return drop_empty(spark.read.format(source_format).load(paths).select("value"))

    try:
        live.run_live(spark, source, read_lines, BatchScorer(models, prepared, output, search=search),
                      checkpoint, run_seconds, batch_bytes)
    finally:
        prepared.release()
    if not path_exists(spark, output):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return compact_csv(spark, output, compacted, OUTPUT_SCHEMA, 1, mode, columns=OUTPUT_COLUMNS)


def feed_lines(spark: SparkSession, source: str, source_format: str = "text",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of ``value`` lines, from text files or a Parquet table folder."""
    if source_format == "text":
        return read_text_stream(spark, source, max_files_per_trigger)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return read_table_stream(spark, parent, name.removesuffix(".parquet"),
                             max_files_per_trigger).select("value")


def train_then_stream(spark: SparkSession, export_csv: str, model_folder: str, source: str,
                      output_folder: str, checkpoint: str, run_seconds: float | None = None,
                      source_format: str = "text", mode: str = "errorifexists") -> DataFrame:
    """Get the models, report hold-out metrics, stream-score the feed, stop, compact.

    With ``run_seconds`` the stream stays open so long for files that still arrive; without,
    it ends with the input.

    Returns the compacted prediction log. The stream's output folder and checkpoint are
    shared by all runs (a rerun continues where the last one stopped); the hold-out
    report and the compacted file of each run go to new sub-folders. A second run
    with the same folders loads the models and trains nothing.
    """
    _, cleaned = _train_and_evaluate(spark, export_csv, model_folder, f"{output_folder}/training")
    train, _ = train_test_split(binary_rows(cleaned), "id", TEST_WEIGHT, SPLIT_SEED)
    models = load_models(spark, model_folder, train)
    corpus = neighbour_table(spark, models, cleaned, f"{output_folder}/tables")
    compacted = f"{output_folder}/compacted/{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    output = f"{output_folder}/stream"
    if run_seconds is not None:
        return score_live_feed(spark, source, models, corpus, output, checkpoint, compacted, run_seconds, source_format, mode)
    return score_feed_to_csv(spark, feed_lines(spark, source, source_format), models, corpus,
                             output, checkpoint, compacted, mode)


def score_feed_with_restart(spark: SparkSession, source: str, models: ModelSet, corpus: DataFrame,
                            folder: str, source_format: str = "text", poll_seconds: float = 0.5,
                            mode: str = "errorifexists") -> DataFrame:
    """Run the scoring stream, stop it after its first completed micro-batch, restart it
    on the same checkpoint and output until the input is exhausted, then compact once.

    The checkpoint's offset and commit logs make the second run start where the first
    stopped; a batch cut off by the stop is replayed into its own folder.
    """
    output, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    prepared = PreparedCorpus(corpus)
    try:
        lines = drop_empty(feed_lines(spark, source, source_format, 1).select("value"))
        first = start_scoring(spark, lines, models, prepared, output, checkpoint, trigger="1 second")
        while first.isActive and not [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]:
            time.sleep(poll_seconds)
        first.stop()
        lines = drop_empty(feed_lines(spark, source, source_format, 1).select("value"))
        second = start_scoring(spark, lines, models, prepared, output, checkpoint)
        runner.await_end(second)
    finally:
        prepared.release()
    return compact_csv(spark, output, f"{folder}/compacted", OUTPUT_SCHEMA, 1, mode,
                       columns=OUTPUT_COLUMNS)


