"""Streams on invented feed files: stream equals batch, restarts add nothing, and the
stream aggregates equal their batch counterparts."""

import os
import random
import tempfile
from collections import Counter

import pytest
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.models import fit_or_load
from tweetlens.plans.workflow import neighbour_table, score_feed_with_restart, score_live_feed
from tweetlens.sources.stream import read_text_stream
from tweetlens.streaming import runner

POSITIVE = "love great happy awesome wonderful".split()
NEGATIVE = "hate awful sad terrible horrible".split()
FILLER = "today work home friend coffee weather phone music".split()

# Invented feed lines: positive, negative, a repeat, an empty line (dropped), a
# whitespace-only line (kept) and a line with a comma and quotes.
FILES = [
    ["love great today", "hate awful home", "love great today", "", "   "],
    ['she said "wonderful, happy" coffee', "sad terrible phone", "music"],
    ["happy happy friend", "horrible weather", "", "@someone awesome work!!"],
]


@pytest.fixture(scope="module")
def setup(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        label = i % 2
        words = rnd.choices(POSITIVE if label else NEGATIVE, k=3) + rnd.choices(FILLER, k=4)
        rows.append((i, label, words, i))
    corpus = spark.createDataFrame(rows, "id long, label int, filtered array<string>, row_key long")
    folder = tempfile.mkdtemp(prefix="tweetlens-stream-")
    models = fit_or_load(spark, f"{folder}/models", corpus.coalesce(1), parallelism=2,
                         logreg_grid=[(0.0, True)], forest_grid=[(5, 10)])
    table = neighbour_table(spark, models, corpus, f"{folder}/tables")
    source = f"{folder}/lines"
    os.makedirs(source)
    for n, lines in enumerate(FILES):
        with open(f"{source}/part-{n}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder, models, table, source


def expected_lines():
    return Counter(line for lines in FILES for line in lines if line != "")


def test_limited_batches(spark, setup):
    folder, _, _, source = setup
    sizes = []
    query = read_text_stream(spark, source, max_bytes_per_trigger=1).writeStream.foreachBatch(
        lambda lines, _: sizes.append(lines.count())).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(sizes) == sorted(len(lines) for lines in FILES)


def test_restart_adds_no_duplicates(spark, setup):
    folder, models, table, source = setup
    out = score_feed_with_restart(spark, source, models, table, f"{folder}/restart")
    rows = out.collect()
    assert Counter(r["text"] for r in rows) == expected_lines()
    assert len([f for f in os.listdir(f"{folder}/restart/compacted") if f.endswith(".csv")]) == 1


def test_clean_stream_equals_batch(spark, setup):
    folder, _, _, source = setup
    stream = read_text_stream(spark, source)
    out = f"{folder}/clean"
    runner.append_to_parquet(clean_text(stream, "value", keep_text=True), f"{out}/data", f"{out}/ck")
    batch = clean_text(spark.read.text(source), "value", keep_text=True)
    cols = ["value", "filtered", "alias", "repetition", "exclamation"]
    streamed = sorted(map(str, spark.read.parquet(f"{out}/data").select(*cols).collect()))
    assert streamed == sorted(map(str, batch.select(*cols).collect()))


def test_changelog_snapshots_keep_the_latest_rows(spark, setup):
    folder, _, _, _ = setup
    out = f"{folder}/changelog"
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)]]):
        spark.createDataFrame(rows, "k string, n long").write.parquet(f"{out}/batch_id={batch}")
    want = {"a": 2, "b": 7, "c": 5}
    plain = runner.latest_rows(spark, out, ["k"], fold_after=50)
    assert {r["k"]: r["n"] for r in plain.collect()} == want
    folded = runner.latest_rows(spark, out, ["k"], fold_after=2)
    assert {r["k"]: r["n"] for r in folded.collect()} == want
    assert os.path.isdir(f"{out}/_snapshots/upto=3")
    spark.createDataFrame([("c", 9)], "k string, n long").write.parquet(f"{out}/batch_id=4")
    again = runner.latest_rows(spark, out, ["k"], fold_after=2)
    assert {r["k"]: r["n"] for r in again.collect()} == {"a": 2, "b": 7, "c": 9}
