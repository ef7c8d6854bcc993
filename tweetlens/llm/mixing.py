"""Mixing document sources to target weights by temperature.

A source with share p of all tokens gets a weight in proportion to ``p ** exponent``. An
exponent of 1 keeps the sources' own shares, 0 makes them equal. The exponent is found by
bisection, so that the weights reach a target entropy or no source is repeated more often
than a limit allows. The weights are then realised as passes over each source: a pass reads
the source's blocks in a random order, and each block's documents in a random order, until
the source's token budget is used up.

Everything runs as DataFrame expressions. No step gathers a source: tokens are summed per
block, and only these sums are accumulated along a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tweetlens.llm.tables import staged
from tweetlens.session import read_table

BLOCK_DOCUMENTS = 1000
MOST_PASSES = 2.0
_WORD = r"[^ \t-\r]+"
_HALVINGS = 6
_ROUNDS = 4


def find_exponent(sources: DataFrame, target_entropy: float | None = None,
                  most_passes: float | None = None) -> float:
    """The exponent in [0, 1] for ``sources``, one row per source with its ``share`` > 0.

    With ``target_entropy`` (in nats), the largest exponent whose weights have at least that
    entropy, or 0. With ``most_passes``, the smallest exponent with which the most repeated
    source gets at most that many times the passes of the least repeated one. Both figures
    fall as the exponent grows. A job halves the interval six times: it evaluates all
    midpoints that these steps can meet.
    """
    if (target_entropy is None) == (most_passes is None):
        raise ValueError("give either target_entropy or most_passes")
    x, power = F.col("exponent"), F.pow("share", F.col("exponent"))
    if most_passes is None:
        figure, bound = F.log(F.sum(power)) - x * F.sum(power * F.log("share")) / F.sum(power), target_entropy
    else:
        repeats = F.pow("share", x - 1)
        figure, bound = F.max(repeats) / F.min(repeats), most_passes
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        step = (high - low) / 2 ** _HALVINGS
        points = F.array(*[F.lit(low + k * step) for k in range(2 ** _HALVINGS + 1)])
        above = (
            sources.select("share", F.explode(points).alias("exponent")).groupBy("exponent")
            .agg(figure.alias("figure")).where(F.col("figure") > bound).agg(F.max("exponent")).first()[0]
        )
        if above is None:
            return low
        if above >= high:
            return high
        low, high = above, above + step
    return low if most_passes is None else high


def source_plan(tokens: DataFrame, target_entropy: float | None = None, most_passes: float | None = None,
                budget: int | None = None) -> DataFrame:
    """Per source of ``tokens`` (source, tokens): its ``weight``, the ``quota`` of tokens that
    it contributes, ``source_tokens`` and ``documents``.

    Without a ``budget`` of tokens for the whole mixture, it is the smallest one with which
    every source is read at least once as a whole.
    """
    sources = staged(tokens.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"), F.count("*").alias("documents")), "sources")
    total = sources.agg(F.sum("source_tokens")).first()[0] or 1
    shares = sources.withColumn("share", F.col("source_tokens") / total)
    exponent = find_exponent(shares, target_entropy, most_passes)
    sums = shares.agg(F.sum(F.pow("share", F.lit(exponent))).alias("norm"),
                      F.max(F.pow("share", F.lit(1 - exponent))).alias("largest")).first()
    norm = sums["norm"] or 1.0
    tokens_in_all = budget if budget is not None else total * norm * (sums["largest"] or 1.0)
    weight = F.pow("share", F.lit(exponent)) / norm
    return shares.select("source", "source_tokens", "documents", weight.alias("weight"),
                         F.round(weight * tokens_in_all).cast("bigint").alias("quota"))


def _source_key(source: Column) -> Column:
    """``source`` as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _block(doc_id: Column, documents: Column, block_documents: int) -> Column:
    """The block of a document in a source of so many ``documents``."""
    return F.pmod(F.xxhash64(doc_id, F.lit("block")), F.ceil(documents / block_documents))


def _turn(number: Column, block: Column, doc_id: Column) -> Column:
    """A value that sorts the draws of a source as :func:`mix_sources` makes them: by pass,
    then by the random order of blocks, then by that of documents."""
    return F.struct(number.alias("pass"), F.xxhash64(block, number).alias("block_order"), block.alias("block"),
                    F.xxhash64(doc_id, number).alias("order"), doc_id.alias("doc_id"))


def mix_sources(docs: DataFrame, target_entropy: float | None = None, most_passes: float | None = None,
                budget: int | None = None, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Draw documents so that each source contributes its target share of tokens.

    Reads ``doc_id``, ``text`` and ``source``; other columns may have any name. Returns one
    row per draw: doc_id, source, tokens, weight (of the source), pass (from 1), block, and
    ``progress`` from 0 to 1, the place in the mixture. Read in the order of ``progress``,
    every stretch of the mixture has about the target weights.

    A document's tokens are its words and one end mark, so null and empty texts count one.
    A null source is a source of its own. Rows that repeat a doc_id are drawn separately.
    The last document of a quota may exceed it. An empty table gives an empty one.
    """
    tokens = staged(docs.select("doc_id", "source", (F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD)) + 1).cast("bigint").alias("tokens")), "tokens")
    plan = staged(source_plan(tokens, target_entropy, most_passes, budget), "plan")
    key = _source_key(F.col("source"))
    draws = (
        tokens.withColumn("key", key).join(plan.withColumn("key", key).drop("source"), "key")
        .withColumn("block", _block(F.col("doc_id"), F.col("documents"), block_documents))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("quota") / F.col("source_tokens")).cast("int"))))
    )
    # Where each block starts in its pass, from the sums of the blocks.
    shuffled = Window.partitionBy("key", "pass").orderBy(F.xxhash64("block", "pass"), "block")
    blocks = (
        draws.groupBy("key", "pass", "block").agg(F.sum("tokens").alias("block_tokens"))
        .withColumn("block_start", F.sum("block_tokens").over(shuffled) - F.col("block_tokens"))
        .drop("block_tokens")
    )
    inside = Window.partitionBy("key", "pass", "block").orderBy(F.xxhash64("doc_id", "pass"), "doc_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = ((F.col("pass") - 1) * F.col("source_tokens") + F.col("block_start")
             + F.sum("tokens").over(inside) - F.col("tokens"))
    return (
        draws.join(blocks, ["key", "pass", "block"]).withColumn("start", start).where("start < quota")
        .select("doc_id", "source", "tokens", "weight", "pass", "block", (F.col("start") / F.col("quota")).alias("progress"))
    )


def repeat_to_weights(docs: DataFrame, most_passes: float = MOST_PASSES) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` draws it, all columns kept.

    Every document stays at least once; documents of small sources are repeated, at most
    ``most_passes`` times, rounded up. Rows that share doc_id and source are repeated alike.

    A source's last draw tells for each of its documents how often it was drawn, so texts
    meet one row per source and are not shuffled.
    """
    draws = mix_sources(docs, most_passes=most_passes)
    last = draws.groupBy(_source_key(F.col("source")).alias("key")).agg(
        F.max(_turn(F.col("pass"), F.col("block"), F.col("doc_id"))).alias("last"))
    documents = docs.groupBy(_source_key(docs["source"]).alias("key")).agg(F.count("*").alias("documents"))
    ends = staged(documents.join(last, "key", "left"), "ends")
    block = _block(F.col("row.doc_id"), F.col("documents"), BLOCK_DOCUMENTS)
    drawn = F.filter(F.sequence(F.lit(1), F.col("last.pass")),
                     lambda number: _turn(number, block, F.col("row.doc_id")) <= F.col("last"))
    times = F.greatest(F.lit(1), F.size(drawn))
    return (
        docs.select(F.struct("*").alias("row"), _source_key(docs["source"]).alias("key")).join(ends, "key")
        .select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")
    )


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of all ``documents`` in which no source is read more than twice as often as
    another: which document is drawn when."""
    return mix_sources(read_table(spark, data_dir, "documents"), most_passes=MOST_PASSES)
