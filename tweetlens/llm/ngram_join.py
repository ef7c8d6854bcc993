"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Two documents link when their sets A and B of five-word shingles satisfy
``100 * |A & B| >= 80 * |A | B|``. The join never compares all pairs:

1. *Keys.* All documents that hold a shingle are counted. In the order of these counts, rarest
   first, two linking sets have one of their first ``|A| - 0.8 |A| + 1`` shingles in common.
   Of these, a document's keys are the ones that other documents hold too. Most documents
   have none, however many passages they share with others. Only documents that are
   connected through shared keys can link.
2. *Tiles.* The connected documents, one per distinct set, are dealt into tiles. A group that
   is too large for one tile is cut into bands of set sizes; sets that link are in the same
   band or in neighbouring ones, which share a tile. In a tile, each set is compared with
   those of the sizes that it can link with. Hashed bitmaps come first: every bit that only
   one set has stands for at least one shingle that the other lacks, which bounds the overlap
   from above. What the bound leaves is decided by intersecting the sorted arrays.
3. *Large bands.* A band that needs several tiles is first compared inside its tiles, with
   some common members in each. This connects most of what links. Only the keys whose holders
   are still in different parts are left open, and only their holders are compared again,
   each with those that it is connected to by open keys.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tweetlens.llm.arrays import pack_integers, row_blocks, runs_of_equal, shingle_sets, text_bytes, unpack_integers
from tweetlens.llm.components import connected_components
from tweetlens.llm.tables import maybe_in, staged, texts_as_bytes, without_documents
from tweetlens.session import read_table

SHINGLES_PER_BUCKET = 3_000_000
FREQUENT_SHARE = 0.01
TILE_SETS = 4096
SHINGLES_PER_SET = 4096
COMMON_SETS = 32
# Sizes of linking sets differ at most by a factor of 5/4; a little more allows for rounding.
BAND_RATIO = 1.2501
_BITMAP_WORDS = 1 << 22
_BLOCK_BYTES = 8 << 20
_U = np.uint64


def first_shingles(size: np.ndarray | int) -> np.ndarray | int:
    """Of how many of its first shingles, in any fixed order, a set has one in common with each
    set that it links with."""
    return size - (4 * size + 4) // 5 + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The doc_ids and shingle sets of a bounded amount of text at a time."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            yield batch.column("doc_id")[a:b], list(shingle_sets(data, offsets[a:b + 1]))


def _set_batches(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of every set; a block's first row also lists its frequent shingles."""
    for ids, sets in _blocks(blocks):
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(8, FREQUENT_SHARE * len(sets))
        frequent = list(zip(shingles[often].view(np.int64).tolist(), counts[often].tolist()))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(x) for x in sets], pa.int64()),
             pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
             pa.array([frequent] + [None] * (len(sets) - 1), _FREQUENT)],
            names=["doc_id", "n_shingles", "set_digest", "frequent"])


_FREQUENT = pa.list_(pa.struct([("shingle", pa.int64()), ("documents", pa.int64())]))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _spare(sizes: np.ndarray, n_often: np.ndarray) -> np.ndarray:
    """How many of a document's first shingles are frequent, if all others come in only one
    document. Below zero, as many others could be shared without being among the first."""
    return first_shingles(sizes) - sizes + n_often


def _shingle_batches(frequent, buckets: int):
    """Deal all shingles out to ``buckets``: their low bytes, which of ``ids`` holds each, and
    the sizes of these documents' sets, with how many frequent shingles are among them. Frequent
    shingles come last in the order and are not counted. The few documents whose first
    shingles include some send these along as ``sure`` pairs of key and doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(frequent.value, np.uint64)
        for ids, sets in _blocks(batches):
            ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(ids, kind="stable")
            ids, sets = ids[order], [sets[i] for i in order]
            sizes = np.array([len(x) for x in sets])
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), sizes)
            often = _is_in(shingles, known)
            n_often = np.bincount(owner[often], minlength=len(ids))
            spare = _spare(sizes, n_often)
            rank = np.arange(often.sum()) - np.repeat(np.cumsum(n_often) - n_often, n_often)
            sure = np.flatnonzero(often)[rank < spare[owner[often]]]
            sure = np.stack((shingles[sure].view(np.int64), ids[owner[sure]]))
            shingles, owner = shingles[~often], owner[~often]
            bucket = (shingles >> _U(32)) * _U(buckets) >> _U(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            rows = []
            for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                if x < y:
                    used, place = np.unique(owner[order[x:y]], return_inverse=True)
                    rows.append((b, int(y - x), len(used), shingles[order[x:y]].astype(np.uint32).tobytes(),
                                 pack_integers(np.diff(place, prepend=0), 4), pack_integers(np.diff(ids[used], prepend=0)),
                                 pack_integers(sizes[used], 4), pack_integers(n_often[used], 4), b""))
            if sure.size:
                rows.append((int(sure[0, 0]) % buckets, 0, 0, *[b""] * 5, sure.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [[]] * 9, (*[pa.int32()] * 3, *[pa.binary()] * 6))],
                names=["bucket", "n_shingles", "n_ids", "shingles", "places", "ids", "sizes", "often", "sure"])

    return run


def _count_bucket(buckets: int):
    """Find the shared shingles of a bucket; send them on by document, with their counts."""

    def run(bucket: pa.Table) -> pa.Table:
        parts = [[np.zeros(0, t)] for t in (np.uint32, np.int64, np.int64)]
        sure = [np.zeros((2, 0), np.int64)]
        for row in bucket.to_pylist():
            n = row["n_ids"]
            place = np.cumsum(unpack_integers(row["places"], row["n_shingles"], 4).astype(np.int32), dtype=np.int64)
            parts[0].append(np.frombuffer(row["shingles"], np.uint32))
            parts[1].append(np.cumsum(unpack_integers(row["ids"], n).view(np.int64))[place])
            parts[2].append(_spare(unpack_integers(row["sizes"], n, 4).view(np.int64),
                                   unpack_integers(row["often"], n, 4).view(np.int64))[place])
            sure.append(np.frombuffer(row["sure"], np.int64).reshape(2, -1))
        keys, ids, spare = map(np.concatenate, parts)
        order = np.argsort(keys, kind="stable")
        starts = runs_of_equal(keys[order])
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(lengths := np.diff(np.append(starts, len(keys))), lengths)
        shared = counts > 1
        number = bucket.column("bucket")[0].as_py()
        sure = np.concatenate(sure, axis=1)
        keys = np.concatenate((keys[shared].astype(np.int64) | number << 32, sure[0]))
        ids = np.concatenate((ids[shared], sure[1]))
        spare = np.concatenate((spare[shared], np.zeros(sure.shape[1], np.int64)))
        counts = np.concatenate((counts[shared], np.zeros(sure.shape[1], np.int64)))
        order = np.lexsort((ids, ids % buckets))
        cuts = np.searchsorted((ids % buckets)[order], np.arange(buckets + 1))
        rows = [(b, int(j - i), pack_integers(keys[order[i:j]]), pack_integers(np.diff(ids[order[i:j]], prepend=0)),
                 pack_integers(spare[order[i:j]]), pack_integers(counts[order[i:j]]))
                for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 6, (pa.int32(), pa.int32(), *[pa.binary()] * 4))],
            names=["bucket", "n", "keys", "ids", "spare", "counts"])

    return run


def _choose_keys(bucket: pa.Table) -> pa.Table:
    """Of each document's shared shingles, those among its first; a count of 0 marks sure ones."""
    rows = bucket.to_pylist()
    keys, spare, counts = (np.concatenate([unpack_integers(r[c], r["n"]).view(np.int64) for r in rows])
                           for c in ("keys", "spare", "counts"))
    ids = np.concatenate([np.cumsum(unpack_integers(r["ids"], r["n"]).view(np.int64)) for r in rows])
    sure = counts == 0
    order = np.lexsort((keys, counts, ids))
    order = order[~sure[order]]
    starts = runs_of_equal(ids[order])
    lengths = np.diff(np.append(starts, len(order)))
    rank = np.arange(len(order)) - np.repeat(starts, lengths)
    chosen = np.concatenate((order[rank < spare[order] + np.repeat(lengths, lengths)], np.flatnonzero(sure)))
    return pa.table({"key": keys[chosen], "doc_id": ids[chosen]})


def _shared_keys(texts: DataFrame, sets: DataFrame, shingles_per_bucket: int) -> DataFrame:
    """The keys of all documents that have some: ``key`` and ``doc_id``."""
    context = texts.sparkSession.sparkContext
    total = sets.agg(F.sum("n_shingles"), F.count("*")).first()
    # Fewer than mean set size / FREQUENT_SHARE shingles can be in so many documents.
    frequent = (
        sets.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.documents").alias("documents"))
        .where(F.col("documents") >= max(8, FREQUENT_SHARE * total[1])).select("shingle").collect()
    )
    frequent = context.broadcast(np.sort(np.array([r[0] for r in frequent], np.int64).view(np.uint64)).tobytes())
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  (total[0] or 0) // shingles_per_bucket + 1)
    return staged(
        texts.mapInArrow(_shingle_batches(frequent, buckets),
                         "bucket int, n_shingles int, n_ids int, shingles binary, places binary, ids binary, "
                         "sizes binary, often binary, sure binary")
        .groupBy("bucket").applyInArrow(
            _count_bucket(buckets), "bucket int, n int, keys binary, ids binary, spare binary, counts binary")
        .groupBy("bucket").applyInArrow(_choose_keys, "key bigint, doc_id bigint"), "keys")


def _connected_by(keys: DataFrame) -> DataFrame:
    """Number the groups of documents that are connected through shared keys: ``doc_id`` and ``cluster``."""
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("b"))
    links = keys.join(leaders, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    return connected_components(links).toDF("doc_id", "cluster")


def _bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    """One hashed bitmap of ``words`` * 64 bits per set."""
    out = np.zeros((len(sets), words), np.uint64)
    for row, shingles in zip(out, sets):
        bits = np.unique(shingles & np.uint64(64 * words - 1))
        starts = runs_of_equal(bits >> np.uint64(6))
        row[(bits[starts] >> np.uint64(6)).astype(np.int64)] = np.bitwise_or.reduceat(
            np.uint64(1) << (bits & np.uint64(63)), starts)
    return out


def link_sets(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between sorted sets, ordered by size, that join different ``groups``.

    Returns enough links to connect whatever the sets' links connect; pairs that are already
    connected are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    groups, links = groups.copy(), []
    words = 1 << max(2, int(sizes[-1]).bit_length() - 5)
    words = max(4, min(words, 1 << int(_BITMAP_WORDS // len(sets)).bit_length() - 1))
    maps = _bitmaps(sets, words)
    for i, own in enumerate(sets):
        last = np.searchsorted(sizes, len(own) * 5 // 4, "right")
        others = i + 1 + np.flatnonzero(groups[i + 1:last] != groups[i])
        if not len(others):
            continue
        least = (4 * (len(own) + sizes[others]) + 8) // 9
        overlap = len(own) - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        others, least = others[overlap >= least], least[overlap >= least]
        overlap = sizes[others] - np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        for j, enough in zip(others[overlap >= least], least[overlap >= least]):
            if groups[j] != groups[i] and len(np.intersect1d(own, sets[j], assume_unique=True)) >= enough:
                links.append((i, int(j)))
                groups[groups == groups[j]] = groups[i]
    return links


def _link_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Links in one tile of texts; ``part`` numbers what is known to be connected."""
    data = pa.array(tile["text"], pa.large_binary())
    sets = list(shingle_sets(*text_bytes(data)))
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids = tile["doc_id"].to_numpy()[order]
    links = link_sets([sets[i] for i in order], tile["part"].to_numpy()[order])
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def _tile_links(docs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compare the texts of ``docs`` as ``tiles`` (doc_id, part, cluster, band, tile) deals them out."""
    tiles = staged(tiles, "tiles")
    dealt = docs.where(maybe_in(docs["doc_id"], tiles)).join(tiles, "doc_id").select(*_GROUP, "tile", "doc_id", "part", "text")
    return staged(dealt.groupBy(*_GROUP, "tile").applyInPandas(_link_tile, "a bigint, b bigint"), "links")


_GROUP = ("cluster", "band")


def _with_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Add ``tiles``, the number of tiles that each cluster and band needs. A tile holds
    ``tile_sets`` documents, or fewer when they are long."""
    load = F.greatest(F.count("*"), F.sum("n_shingles") / SHINGLES_PER_SET)
    several = members.groupBy(*_GROUP).agg(F.ceil(load / tile_sets).cast("int").alias("tiles")).where("tiles > 1")
    return members.join(several, [*_GROUP], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))


def _home() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _verified_links(docs: DataFrame, members: DataFrame, keys: DataFrame, tile_sets: int) -> DataFrame:
    """Links among ``members`` (doc_id, cluster, n_shingles), enough of them to connect all that link."""
    whole = staged(_with_tiles(members.withColumn("band", F.lit(0)), tile_sets), "members")
    # Each set is dealt to its own band and to the one below, where it meets somewhat smaller sets.
    band = F.floor(F.log("n_shingles") / math.log(BAND_RATIO)).cast("int")
    banded = _with_tiles(
        whole.where("tiles > 1").drop("tiles").withColumn("band", F.explode(F.array(band - 1, band))), tile_sets)
    members = staged(whole.where("tiles = 1").unionByName(banded), "bands")
    large = members.where("tiles > 1")
    # Common members: about COMMON_SETS documents of each large band, chosen by their hash.
    common = large.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.col("tiles") * (tile_sets // COMMON_SETS)) == 0)
    dealt = members.select(*_GROUP, "doc_id", F.col("doc_id").alias("part"), _home().alias("tile")).union(
        common.select(*_GROUP, "doc_id", "doc_id", _each("tiles"))).distinct()
    links = _tile_links(docs, dealt)
    return links if large.isEmpty() else links.union(_links_between_parts(docs, large, keys, links, tile_sets))


def _links_between_parts(
    docs: DataFrame, members: DataFrame, keys: DataFrame, links: DataFrame, tile_sets: int,
) -> DataFrame:
    """Links among ``members`` that join what ``links`` leaves in different parts."""
    parts = connected_components(links).toDF("doc_id", "part")
    members = members.select("doc_id", "band", "n_shingles").join(parts, "doc_id", "left").withColumn(
        "part", F.coalesce("part", "doc_id"))
    held = staged(keys.join(members, "doc_id"), "held")
    still_open = held.groupBy("key", "band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    held = staged(held.join(still_open, ["key", "band"], "left_semi"), "open")
    placed = staged(
        _with_tiles(held.drop("key").distinct().join(_connected_by(held.select("key", "doc_id").distinct()), "doc_id"),
                    tile_sets), "parts")
    # Members of a group's largest part meet the others only; these are cut into slices.
    main = placed.groupBy(*_GROUP, "part").count().groupBy(*_GROUP).agg(F.max_by("part", "count").alias("main"))
    position = F.row_number().over(Window.partitionBy(*_GROUP, _home()).orderBy("doc_id")) - 1
    rest = placed.join(main, [*_GROUP]).where("part <> main").withColumn(
        "slice", F.floor(position * F.col("tiles") / tile_sets).cast("int"))
    slices = rest.groupBy(*_GROUP).agg((F.max("slice") + 1).alias("slices"))
    columns = (*_GROUP, "doc_id", "part", "slices")
    everywhere = rest.join(slices, [*_GROUP]).select(*columns, "slice", _each("tiles").alias("tile"))
    at_home = placed.join(slices, [*_GROUP]).select(*columns, _each("slices").alias("slice"), _home().alias("tile"))
    again = everywhere.union(at_home).select(
        *_GROUP, "doc_id", "part", (F.col("tile") * F.col("slices") + F.col("slice")).alias("tile")).distinct()
    return _tile_links(docs, again)


def similar_components(docs: DataFrame, tile_sets: int = TILE_SETS, shingles_per_bucket: int = SHINGLES_PER_BUCKET) -> DataFrame:
    """Connect documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    Reads ``doc_id`` and ``text``; other columns may have any name. Returns one row per
    document: doc_id, n_shingles (set size) and component_id, the smallest doc_id reachable
    by links, the document's own included.

    A text with fewer than five words has its whole word sequence as its only shingle. Null
    and empty texts and texts of white space have an empty set and link with nothing. Rows
    that repeat a doc_id are separate rows of one document. Rows without doc_id
    only belong to the component of an equal set. An empty table gives an empty one.
    """
    rows = texts_as_bytes(docs)
    sets = staged(rows.mapInArrow(
        _set_batches, "doc_id bigint, n_shingles bigint, set_digest binary, "
                      "frequent array<struct<shingle:bigint,documents:bigint>>"), "sets")
    texts = rows.where("doc_id is not null")
    keys = _shared_keys(texts, sets, shingles_per_bucket)
    # One document per distinct set speaks for its copies.
    speakers = sets.where("set_digest is not null and doc_id is not null").groupBy("set_digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    speakers = staged(speakers, "speakers")
    members = speakers.join(_connected_by(keys), "doc_id").select("doc_id", "cluster", "n_shingles")
    several = members.groupBy("cluster").count().where("count > 1").select("cluster")
    links = _verified_links(texts, staged(members.join(several, "cluster", "left_semi"), "clusters"), keys, tile_sets)
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    # Documents with neither copies nor links need no look-up.
    known = speakers.join(components, "doc_id", "left").where("copies > 1 or component is not null").select(
        "set_digest", F.coalesce("component", "doc_id").alias("component"))
    return sets.join(known, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each component of similar documents, and all
    documents that resemble no other; all columns stay.

    Documents with a null or empty text, and rows without doc_id, stay. Rows that share a
    doc_id are one document, and stay or go together. An empty table gives an empty one."""
    found = staged(similar_components(docs), "components")
    return without_documents(docs, found.where("doc_id <> component_id"))


def similar_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents over the whole ``documents`` table."""
    return similar_components(read_table(spark, data_dir, "documents"))
