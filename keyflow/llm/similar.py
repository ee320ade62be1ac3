"""N-gram Jaccard join: link documents whose sets of word shingles overlap enough.

The incidence matrix of documents and shingles is multiplied with itself in blocks. Three
bounds keep the product small and lose no link:

* Documents with equal sets are one row of the matrix.
* Two sets of size n and m with Jaccard similarity t share a shingle among the first
  ``n - ceil(t * n) + 1`` of each, in any order that is the same for all. Only those columns
  are multiplied; rare shingles come first, so common passages hardly meet.
* At their first common shingle, the shingles that are left in the smaller rest bound the
  overlap; later, so do the common ones among the first with those behind them. Pairs below
  what their sizes need are discarded.

The overlap of the other pairs is counted on the full sets. A shingle that many documents
share does not produce all pairs: its documents are first compared with the one that holds
the fewest rare shingles; after that, only documents not yet connected are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.llm.texts import Piece, distinct, is_in, mix, pieces

WORDS = 5
PERCENT = 75
#: Shingles found in so many texts of one block of shingles count as common.
COMMON = 8
COMMON_BLOCK = 2_000_000
MOST_COMMON = 1_000_000
_LEVEL_BITS = 4
_FILTER_BITS = 25
_CLASS = 1.03  # sizes of one class differ by so much at most


def shingle_sets(piece: Piece, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words forms one
    shingle; a text without words has none."""
    hashes, whole = piece.shingles(words)
    rows = piece.word_rows
    bounds = np.searchsorted(rows, np.arange(piece.rows + 1))
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            sets.append(distinct(hashes[start:end - words + 1]) >> np.uint64(_LEVEL_BITS))
        elif end > start:
            own = piece.word_hashes[start:end] * np.arange(3, 2 * (end - start) + 3, 2, dtype=np.uint64)
            sets.append(mix(own.sum(keepdims=True) + np.uint64(end - start)) >> np.uint64(_LEVEL_BITS))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _key(own: np.ndarray) -> int:
    """Identifies a set of shingles."""
    return int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def _measure(words: int):
    """Rows for the documents (doc_id, key, size), and rows without doc_id for common
    shingles (shingle, texts)."""
    def run(batches):
        block, held, seen = [], 0, set()
        for batch in batches:
            ids = batch.column(0)
            for first, piece in pieces(batch.column(1)):
                sets = shingle_sets(piece, words)
                keys = [_key(s) if len(s) else None for s in sets]
                yield _rows(ids.slice(first, piece.rows), keys, [len(s) for s in sets])
                for key, own in zip(keys, sets, strict=True):
                    if key is not None and key not in seen:
                        seen.add(key)
                        block.append(own)
                        held += len(own)
                if held > COMMON_BLOCK:
                    yield _common(block, ids.type)
                    block, held = [], 0
        if block:
            yield _common(block, ids.type)
    return run


def _rows(ids: pa.Array, keys, sizes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())],
                                      names=["doc_id", "key", "size"])


def _common(block: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    names, counts = np.unique(np.concatenate(block), return_counts=True)
    many = counts >= COMMON
    return _rows(pa.nulls(int(many.sum()), id_type), names[many].view(np.int64), counts[many])


def _ordered(own: np.ndarray, names: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles with their level of commonness in the highest bits, in order."""
    common = is_in(own, names)
    own = own.copy()
    own[common] |= levels[np.searchsorted(names, own[common])]
    return np.sort(own)


def _prefix_length(size: int, percent: int) -> int:
    return size + 1 - -(-percent * size // 100)


def _distinct_sets(batches, words: int):
    """(key, set) for every set, once in each partition."""
    seen = set()
    for batch in batches:
        for _, piece in pieces(batch.column(0)):
            for own in shingle_sets(piece, words):
                if len(own) and (key := _key(own)) not in seen:
                    seen.add(key)
                    yield key, own


def _prefixes(docs: DataFrame, names: np.ndarray, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """The columns to multiply: ``shingle``, ``key``, ``size`` and ``place`` (from 0)."""
    shared = docs.sparkSession.sparkContext.broadcast((names, levels))  # MOST_COMMON shingles at most

    def run(batches):
        parts = []
        for key, own in _distinct_sets(batches, words):
            first = _ordered(own, *shared.value)[:_prefix_length(len(own), percent)]
            parts.append((key, len(own), first))
            if len(parts) == 500:
                yield _prefix_rows(parts)
                parts = []
        if parts:
            yield _prefix_rows(parts)

    return docs.select("text").mapInArrow(run, "shingle bigint, key bigint, size int, place int")


def _prefix_rows(parts: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    lengths = [len(first) for *_, first in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([first for *_, first in parts]).view(np.int64)),
         pa.array(np.repeat(np.array([key for key, *_ in parts], np.int64), lengths)),
         pa.array(np.repeat(np.array([size for _, size, _ in parts], np.int32), lengths)),
         pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))],
        names=["shingle", "key", "size", "place"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and places of two sets at a common shingle allow a link, if it is
    their first."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return ((100 + percent) * most.cast("long") >= percent * (size_a + size_b).cast("long"))


def _by_size(known: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share a shingle, by the classes of sizes that allow a link. The place of the
    shingle in a set bounds the size of its partners, so texts of one template that differ too much do
    not meet at all."""
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / np.log(_CLASS) + 1e-9).cast("int")

    size, place = F.col("own.size"), F.col("own.place")
    most = F.least(size, F.floor((size - place) * (100 + percent) / percent) - size)  # of a partner that is not larger
    least = F.ceil(size * percent / 100)
    a = (known.where(most >= least).withColumn("class", F.explode(F.sequence(size_class(least), size_class(most))))
         .select("shingle", "class", F.col("own").alias("a"), F.col("root").alias("root_a")))
    b = known.select("shingle", size_class(size).alias("class"), F.col("own").alias("b"), F.col("root").alias("root_b"))
    return a.join(b, ["shingle", "class"]).where(
        (F.col("b.size") < F.col("a.size")) | ((F.col("b.size") == F.col("a.size")) & (F.col("b.key") < F.col("a.key"))))


def _may_reach(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose multiplied columns leave a link possible: all
    other common shingles lie behind the multiplied ones of at least one of the two."""
    held = shared.groupBy("own.key", "own.size").agg(F.collect_list("shingle").alias("held"))
    behind = F.floor((F.col("size") * percent + 99) / 100).cast("long") - 1
    held = held.select("key", F.struct("held", F.col("size").cast("long").alias("size"), behind.alias("behind")).alias("own"))
    first, second = (held.select(F.col("key").alias(n), F.col("own").alias(f"own_{n}")) for n in "ab")
    most = F.size(F.array_intersect("own_a.held", "own_b.held")) + F.greatest("own_a.behind", "own_b.behind")
    return (pairs.join(first, "a").join(second, "b")
            .where((100 + percent) * most >= percent * (F.col("own_a.size") + F.col("own_b.size"))).select("a", "b"))


def _count_overlaps(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) that link, by the overlap of their full sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    place = F.pmod(F.col("key"), F.lit(1 << _FILTER_BITS)) + 1  # the bitmap functions count from 1
    maps = (ends.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())  # 2**25 bits at most
    bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for bucket, part in maps:
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for key, own in _distinct_sets(batches, words):
            at = key % (1 << _FILTER_BITS)
            if wanted.value[at // 8] >> (at % 8) & 1:
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([own.tobytes()])], names=["key", "shingles"])

    sets = docs.select("text").mapInArrow(run, "key bigint, shingles binary").dropDuplicates(["key"])

    def link(batches):
        for batch in batches:
            found = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = int(is_in(a, b).sum())
                found.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    first, second = (sets.select(F.col("key").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(link, "a bigint, b bigint"))


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` (the smallest key reachable) for all keys in ``links`` (``a``, ``b``).

    Each round every key hands its larger, then its smaller neighbours to the smallest one it
    knows, until nothing changes; the number of links never grows.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.where("a > b").distinct()
        least = small.groupBy("a").agg(F.min("b").alias("root"))
        links = small.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(links.where("a > b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
        before = now


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document. Two documents link when
    their common shingles are at least ``percent`` of all shingles of both; the component is the
    smallest ``doc_id`` that links reach. Documents without words link with nothing; rows without
    a ``doc_id`` are left out."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = stored(docs.select("doc_id", "text").mapInArrow(_measure(words), f"doc_id {kind}, key bigint, size bigint"))
    common = (measured.where(F.col("doc_id").isNull()).groupBy("key").agg(F.sum("size").alias("texts"))
              .orderBy(F.desc("texts"), "key").limit(MOST_COMMON).toPandas().sort_values("key"))
    names = common["key"].to_numpy(np.int64).view(np.uint64)
    level = np.clip(np.log2(common["texts"].to_numpy(float) / COMMON) + 1, 1, 15).astype(np.uint64)

    columns = _prefixes(docs, names, level << np.uint64(64 - _LEVEL_BITS), words, percent)
    order = Window.partitionBy("shingle").orderBy("place", "key")
    whole = Window.partitionBy("shingle")
    shared = (columns.withColumns({"copy": F.lag("key").over(order), "pivot": F.first(F.struct("key", "size", "place")).over(order),
                                   "low": F.min("key").over(whole), "high": F.max("key").over(whole)})
              .where((F.col("low") < F.col("high")) & (F.col("copy").isNull() | (F.col("copy") != F.col("key")))))
    shared = stored(shared.select("shingle", F.struct("key", "size", "place").alias("own"), "pivot"))

    pairs = shared.where((F.col("own.key") != F.col("pivot.key")) & _may_link("own", "pivot", percent))
    pairs = pairs.select(F.col("own.key").alias("a"), F.col("pivot.key").alias("b")).distinct()
    pairs = stored(_may_reach(pairs, shared, percent))
    links = stored(_count_overlaps(docs, pairs, words, percent))
    roots = components(links)

    known = (shared.select("shingle", "own", F.col("own.key").alias("key")).join(roots, "key", "left")
             .select("shingle", "own", F.coalesce("root", "key").alias("root")))
    open_ = known.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    known = stored(known.join(open_.select("shingle"), "shingle"))
    rest = (_by_size(known, percent).where((F.col("root_a") != F.col("root_b")) & _may_link("a", "b", percent))
            .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())
    rest = stored(_may_reach(rest, shared, percent).join(pairs, ["a", "b"], "left_anti")
                       .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        roots = components(links.unionByName(_count_overlaps(docs, rest, words, percent)))

    found = measured.where(F.col("doc_id").isNotNull()).join(roots, "key", "left").withColumn("group", F.coalesce("root", "key"))
    first = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(first, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those that reach one with a smaller ``doc_id``, with all columns. Rows
    that share a ``doc_id`` stay or go together; rows without one stay."""
    copies = link_documents(docs, words, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
