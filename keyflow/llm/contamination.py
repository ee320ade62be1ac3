"""Benchmark decontamination: find texts that hold passages of benchmark items.

A window slides over each text and gets a 64-bit SimHash of its five-word shingles, each
counted as often as it occurs. Windows are sized after the items: as long as the longest run
that must stay untouched in a passage of at least the wanted similarity. All fingerprints
within ``RADIUS`` bits of an item's are found, since at least one of ``RADIUS + 1`` blocks of
bits must then be equal. Each hit is checked on the passage of the item's full length by
exact similarity of shingles: either all alike, so that text shared by many items hides no
copy, or weighted, where a shingle weighs less the more different items hold it. The greater
value counts. Weights come from all items, whatever group an item is in.

Items are taken in groups of bounded size, each against all texts. Items of fewer than five
words are no evidence and are left out, as are null texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.llm.texts import Piece, distinct, filter_texts, is_in, pieces

WORDS = 5
SIMILARITY = 0.75
RADIUS = 3
GROUP_ITEMS = 20_000
_WIDTHS = (5, 7, 14, 28)
_BLOCK = 64 // (RADIUS + 1)
_ROWS = 8192


def _width(words: int) -> int:
    """A changed word spoils five shingles, so a passage as similar as wanted has at most one
    change in so many words; the longest untouched run is at least this long."""
    changes = int((words - WORDS + 1) * (1 - SIMILARITY) / (1 + SIMILARITY) / WORDS)
    return max(w for w in _WIDTHS if w == _WIDTHS[0] or w <= 0.85 * words / (1 + changes))


def fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """The SimHash of each run of ``width`` shingles (255 at most)."""
    count = len(shingles) - width + 1
    result = np.zeros(max(0, count), np.uint64)
    for first in range(0, count, _ROWS):
        part = shingles[first:first + _ROWS + width - 1]
        # one byte per bit, eight of them in each number, so a sum adds eight bits at once
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        above = _run_sums(bits, width).view(np.uint8) > width // 2
        result[first:first + _ROWS] = np.packbits(above.ravel(), bitorder="little").view(np.uint64)
    return result


def _run_sums(rows: np.ndarray, width: int) -> np.ndarray:
    """The sum of each run of ``width`` rows, put together from runs of 1, 2, 4, ... rows."""
    count = len(rows) - width + 1
    total, done, size = np.zeros((count, rows.shape[1]), rows.dtype), 0, 1
    while done < width:
        if width & size:
            total += rows[done:done + count]
            done += size
        rows = rows[:-size] + rows[size:]
        size *= 2
    return total


@dataclass
class Bag:
    """The distinct shingles of an item, how often each occurs, and the weight of each."""

    names: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


@dataclass
class Index:
    """Fingerprints of item windows by width, with their item and place, and the shingles of
    each item."""

    ids: list
    sizes: list[int]
    bags: list[Bag]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    blocks: dict[int, list[tuple[np.ndarray, np.ndarray]]]


def _runs(piece: Piece) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of ``WORDS`` words or more, with its shingles in order."""
    hashes, _ = piece.shingles(WORDS)
    bounds = np.searchsorted(piece.word_rows, np.arange(piece.rows + 1))
    for row in np.flatnonzero(np.diff(bounds) >= WORDS):
        yield int(row), hashes[bounds[row]:bounds[row + 1] - WORDS + 1]


def _repeats(benchmark: DataFrame) -> DataFrame:
    """The shingles that several items hold: ``shingle`` and ``texts``, the number of different
    items; items of the same shingles count once."""
    def run(batches):
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                sets = [distinct(own).view(np.int64) for _, own in _runs(piece)]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int64()))], names=["shingles"])

    sets = benchmark.select("text").mapInArrow(run, "shingles array<bigint>").distinct()
    return (sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count("*").alias("texts")).where("texts > 1"))


def _weights(names: np.ndarray, repeats: DataFrame) -> np.ndarray:
    """The weight of each of the sorted shingles ``names``: 1 / number of items that hold it."""
    shared = repeats.sparkSession.sparkContext.broadcast(names)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(is_in(batch.column(0).to_numpy().view(np.uint64), shared.value)))

    found = repeats.mapInArrow(run, "shingle bigint, texts bigint").toPandas()  # len(names) at most
    weights = np.ones(len(names))
    weights[np.searchsorted(names, found["shingle"].to_numpy(np.int64).view(np.uint64))] = 1 / found["texts"].to_numpy(float)
    return weights


def build_index(items: list[tuple[object, str]], repeats: DataFrame) -> Index:
    """Index (item_id, text) rows; ``repeats`` has the shingles that several items hold."""
    ids, runs = [], []
    for first, piece in pieces(pa.array([t for _, t in items], pa.string())):
        for row, own in _runs(piece):
            ids.append(items[first + row][0])
            runs.append(own)
    names = distinct(np.concatenate(runs or [np.zeros(0, np.uint64)]))
    weights = _weights(names, repeats)
    index = Index(ids, list(map(len, runs)), [], {}, {})
    for own in runs:
        held, counts = np.unique(own, return_counts=True)
        index.bags.append(Bag(held, counts, weights[np.searchsorted(names, held)]))
    found: dict[int, list] = {}
    for item, run in enumerate(runs):
        width = _width(len(run) + WORDS - 1) - WORDS + 1
        prints = fingerprints(run, width)
        found.setdefault(width, []).append((prints, np.full(len(prints), item), np.arange(len(prints))))
    for width, parts in found.items():
        prints, item, place = map(np.concatenate, zip(*parts, strict=True))
        index.windows[width] = prints, item, place
        index.blocks[width] = []
        for k in range(RADIUS + 1):
            keys = _block(prints, k)
            order = np.argsort(keys, kind="stable")
            index.blocks[width].append((order, np.searchsorted(keys[order], np.arange((1 << _BLOCK) + 1))))
    return index


def _block(prints: np.ndarray, k: int) -> np.ndarray:
    return prints.view(np.uint16).reshape(-1, RADIUS + 1)[:, k]


def similarity(run: np.ndarray, item: Bag) -> float:
    """Jaccard similarity of a run of shingles and an item, counting occurrences: plain or
    weighted, whichever is greater. Shingles that the item lacks weigh as much as its own do on
    average."""
    names, counts = np.unique(run, return_counts=True)
    _, a, b = np.intersect1d(names, item.names, assume_unique=True, return_indices=True)
    common, known = np.minimum(counts[a], item.counts[b]), counts[a]
    best = 0.0
    for weights in (np.ones(len(item.names)), item.weights):
        total, both = item.counts @ weights, common @ weights[b]
        other = known @ weights[b] + (len(run) - known.sum()) * total / item.counts.sum()
        best = max(best, float(both / (total + other - both)))
    return best


def search(piece: Piece, index: Index, least: float = SIMILARITY) -> Iterator[tuple[int, int, int, float]]:
    """For each text and item it holds: text, item, first word and similarity of the best place."""
    hashes, whole = piece.shingles(WORDS)
    rows = piece.word_rows
    starts = np.searchsorted(rows, np.arange(piece.rows + 1))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for width, (prints, item, place) in index.windows.items():
        own = fingerprints(hashes, width)
        found = []
        for k, (order, firsts) in enumerate(index.blocks[width]):
            keys = _block(own, k).astype(np.int64)
            sizes = firsts[keys + 1] - firsts[keys]
            at = np.flatnonzero(sizes)
            many = sizes[at]
            window = np.repeat(at, many)
            nth = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
            other = order[np.repeat(firsts[keys[at]], many) + nth]
            near = np.bitwise_count(own[window] ^ prints[other]) <= RADIUS
            found.append(np.stack([item[other[near]], window[near] - place[other[near]], rows[window[near]]], 1))
        for number, first, row in np.unique(np.concatenate(found), axis=0):
            size = index.sizes[number]
            low, high = max(first, starts[row]), min(first + size, starts[row + 1] - WORDS + 1)
            if high > low:
                like = similarity(hashes[low:high], index.bags[number])
                if like >= least:
                    key, value = (int(row), int(number)), (like, int(starts[row] - low))
                    best[key] = max(best.get(key, (0.0, 0)), value)
    for (row, number), (like, first) in sorted(best.items()):
        yield row, number, -first, like


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of at most ``GROUP_ITEMS`` items each, together of all."""
    benchmark = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    repeats = stored(_repeats(benchmark))
    rows = iter(benchmark.toLocalIterator())
    while group := [tuple(row) for row in islice(rows, GROUP_ITEMS)]:
        yield build_index(group, repeats)


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row for each document and item (``item_id``, ``text``) it holds: ``doc_id``,
    ``item_id``, ``first_word`` (from 0) of the most similar passage, and its ``similarity``."""
    spark = docs.sparkSession
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word bigint, similarity double"
    result = spark.createDataFrame([], schema)
    for index in _indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            for batch in batches:
                for first, piece in pieces(batch.column(1)):
                    found = list(search(piece, shared.value, least))
                    if found:
                        rows, items, places, likes = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([first + r for r in rows])),
                             pa.array([shared.value.ids[i] for i in items], pa.int64() if kinds[1] == "bigint" else None),
                             pa.array(places, pa.int64()), pa.array(likes, pa.float64())],
                            names=["doc_id", "item_id", "first_word", "similarity"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents that hold no passage of ``benchmark``, with all their columns."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(piece: Piece, shared=shared) -> np.ndarray:
            held = np.zeros(piece.rows, bool)
            held[[row for row, *_ in search(piece, shared.value, least)]] = True
            return ~held

        docs = filter_texts(docs, clean)
    return docs
