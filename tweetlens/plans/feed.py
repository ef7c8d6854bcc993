"""Jobs over the live feed.

Table read: ``tweet_stream`` (received_at, created_at, track, value), as a stream
unless stated otherwise; ``tracked_handles`` for topics; the model store for
predictions. Each stream runs until its input is exhausted (available-now
trigger), with its checkpoint and output under a per-application run folder of the
shared work folder, and the job returns the final result read back from the output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions.time import stamp, utc_date
from tweetlens.operators.cleaning import clean_text, drop_empty
from tweetlens.plans.common import cleaned_corpus, tables_dir
from tweetlens.plans.training import models_for, word_vectors_for
from tweetlens.plans.workflow import neighbour_table, score_feed_to_csv
from tweetlens.session import read_table, scoped_dir
from tweetlens.sources.compact import compact_csv
from tweetlens.sources.stream import read_table_stream
from tweetlens.streaming import aggregates as A
from tweetlens.streaming import runner

FEED_CSV_SCHEMA = "received_at timestamp, track string, value string"


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output and checkpoint folder of one job in this application."""
    return f"{scoped_dir(spark, 'streams', data_dir)}/{job}/{spark.sparkContext.applicationId}"


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, data_dir, "tweet_stream", max_files_per_trigger)


def drop_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose line is neither null nor empty (batch)."""
    return drop_empty(read_table(spark, data_dir, "tweet_stream"))


def stamp_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival time of each feed row in the prediction log's MM-dd--HH_mm_ss format (batch)."""
    feed = read_table(spark, data_dir, "tweet_stream")
    return feed.select("received_at", stamp(F.col("received_at")).alias("stamp"))


def clean_stream_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and flags of every non-empty feed line, cleaned as the lines stream in."""
    folder = run_folder(spark, data_dir, "clean_stream_lines")
    cleaned = clean_text(drop_empty(feed_stream(spark, data_dir)).select("value"), "value",
                         keep_text=True)
    runner.append_to_parquet(cleaned.select("value", "filtered", "alias", "repetition", "exclamation"),
                             f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def write_csv_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty feed rows appended as headerless CSV, read back."""
    folder = run_folder(spark, data_dir, "write_csv_stream")
    rows = drop_empty(feed_stream(spark, data_dir)).select("received_at", "track", "value")
    runner.append_to_csv(rows, f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.format("csv").options(**runner.HEADERLESS_OPTIONS).schema(
        FEED_CSV_SCHEMA).load(f"{folder}/out")


def compact_csv_job(spark: SparkSession, data_dir: str, num_files: int = 1,
                    mode: str = "errorifexists") -> DataFrame:
    """The streamed CSV folder merged into ``num_files`` files, read back."""
    write_csv_stream_job(spark, data_dir)
    folder = run_folder(spark, data_dir, "write_csv_stream")
    target = f"{run_folder(spark, data_dir, 'compact_csv')}/{uuid.uuid4().hex[:8]}"
    return compact_csv(spark, f"{folder}/out", target, FEED_CSV_SCHEMA, num_files, mode)


def _changelog(spark, aggregated, folder, keys):
    runner.update_changelog(aggregated, f"{folder}/out", f"{folder}/checkpoint")
    return runner.latest_rows(spark, f"{folder}/out", keys, aggregated.schema)


def stream_volume_by_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct lines per normalised track and hour, over the whole stream."""
    folder = run_folder(spark, data_dir, "stream_volume_by_track")
    copies = A.line_copies_by_track_hour(feed_stream(spark, data_dir))
    return A.volume_from_line_copies(_changelog(spark, copies, folder, ["track", "hour", "value"]))


def stream_distinct_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct non-empty line with its copies and first/last arrival."""
    folder = run_folder(spark, data_dir, "stream_distinct_lines")
    return _changelog(spark, A.distinct_lines(feed_stream(spark, data_dir)), folder, ["value"])


def approx_distinct_stream_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and approximate distinct lines per normalised track."""
    folder = run_folder(spark, data_dir, "approx_distinct_stream_lines")
    return _changelog(spark, A.approx_distinct_by_track(feed_stream(spark, data_dir)), folder,
                      ["track"])


def approx_top_tokens_job(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Tokens holding at least ``support`` of all cleaned feed tokens, with their counts.

    The stream keeps one count per distinct token (the feed's vocabulary), so the
    counts are exact and the cut at ``support`` x N meets any tolerance around it.
    """
    folder = run_folder(spark, data_dir, "approx_top_tokens")
    cleaned = clean_text(drop_empty(feed_stream(spark, data_dir)).select("value"), "value")
    counts = _changelog(spark, A.token_counts(cleaned), folder, ["token"])
    n = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(n * support)).select(
        "token", F.col("count").alias("approx_count"))


def _predicted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    models = models_for(spark, data_dir, ("logreg",))
    feed = drop_empty(feed_stream(spark, data_dir))
    cleaned = clean_text(feed, "value", keep_text=True)
    threshold = models.logreg.bestModel.getThreshold()
    safe = cleaned.withColumn("__tokens", F.coalesce("filtered", F.array().cast("array<string>")))
    scored = models.score(safe, "__tokens", forest=False)
    return scored.withColumn("lr_pred", (F.col("lr_score") > F.lit(threshold)).cast("int"))


def stream_sentiment_by_track_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines the logistic model calls positive, per normalised track and UTC day."""
    folder = run_folder(spark, data_dir, "stream_sentiment_by_track_day")
    agg = A.sentiment_by_track_day(_predicted_feed(spark, data_dir))
    return A.with_share(_changelog(spark, agg, folder, ["track", "day"]))


def stream_sentiment_by_track_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines the logistic model calls positive, per normalised track and UTC hour,
    to see swings within a day (such as one bad day of a busy handle)."""
    folder = run_folder(spark, data_dir, "stream_sentiment_by_track_hour")
    agg = A.sentiment_by_track_hour(_predicted_feed(spark, data_dir))
    return A.with_share(_changelog(spark, agg, folder, ["track", "hour"]))


def stream_sentiment_by_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines the logistic model calls positive, per topic of the tracked handle."""
    folder = run_folder(spark, data_dir, "stream_sentiment_by_topic")
    handles = read_table(spark, data_dir, "tracked_handles")
    agg = A.sentiment_by_topic(_predicted_feed(spark, data_dir), handles)
    return A.with_share(_changelog(spark, agg, folder, ["topic"]))


def neighbour_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaned labelled corpus (labels 0/1), embedded and written once."""
    models = word_vectors_for(spark, data_dir)
    return neighbour_table(spark, models, cleaned_corpus(spark, data_dir),
                           tables_dir(spark, data_dir))


def score_tweet_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty feed line with its LR, RF and KNN classes and batch time stamp."""
    folder = run_folder(spark, data_dir, "score_tweet_stream")
    return score_feed_to_csv(spark, feed_stream(spark, data_dir), models_for(spark, data_dir),
                             neighbour_corpus(spark, data_dir), f"{folder}/out",
                             f"{folder}/checkpoint", f"{folder}/compacted-{uuid.uuid4().hex[:8]}")


def neighbour_agreement_by_day(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per UTC day of ``lines`` (received_at, value), how often the neighbour vote agrees with
    the other classifiers.

    ``predictions`` (text, lr, rf, knn) may repeat a text, always with the same classes. Lines
    are counted per day and text before the join, so a much reposted line meets its classes once
    a day. Lines without a neighbour vote count in ``lines`` only.
    """
    classes = predictions.groupBy(F.col("text").alias("value")).agg(*[F.max(c).alias(c) for c in ("lr", "rf", "knn")])
    copies = lines.groupBy(utc_date(F.col("received_at")).alias("day"), "value").agg(F.count(F.lit(1)).alias("copies"))
    lr, rf = F.col("knn") == F.col("lr"), F.col("knn") == F.col("rf")

    def counted(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    voted = F.col("voted")
    return (
        copies.join(classes, "value", "left").groupBy("day")
        .agg(F.sum("copies").alias("lines"), counted(F.col("knn").isNotNull()).alias("voted"),
             counted(lr).alias("lr_agree"), counted(rf).alias("rf_agree"), counted(lr & rf).alias("all_agree"))
        .withColumn("lr_agree_rate", F.when(voted > 0, F.col("lr_agree") / voted))
        .withColumn("rf_agree_rate", F.when(voted > 0, F.col("rf_agree") / voted))
    )


def knn_agreement_with_classifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the feed, how often the neighbour vote agrees with logistic regression and the
    forest: a fall shows drift between the word vectors and the tuned models."""
    log = score_tweet_stream_job(spark, data_dir)
    return neighbour_agreement_by_day(drop_empty_job(spark, data_dir), log)
