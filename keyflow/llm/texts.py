"""Words and hashes of text columns, computed with numpy on Arrow batches.

A batch is handled in pieces of about a megabyte, so memory stays bounded however many
rows Spark puts in a batch; a longer text forms a piece of its own. Words are the runs
matched by ``[^\\x20\\x09-\\x0D]+``. All hashes are 64 bits wide and the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
PIECE_ROWS = 1024

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_RANDOM = np.random.default_rng(7)
_BYTE_HASH = _RANDOM.integers(0, 2**64, 256, np.uint64)
_PLACE_HASH = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Piece:
    """Some texts of a batch: ``data`` holds their UTF-8 bytes, text i lies between
    ``bounds[i]`` and ``bounds[i + 1]``. Null texts are empty."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.rows = data, bounds, len(bounds) - 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each word."""
        inside = ~_SPACES[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        before[edges], after[edges - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def word_rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return self.row_of(self.spans[0])

    def row_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, "right") - 1

    @cached_property
    def folded(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _FOLD[self.data]

    @cached_property
    def _sums(self) -> dict[bool, np.ndarray]:
        return {}

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
        """A hash of the bytes in each span."""
        size = max(PIECE_BYTES, len(self.data)) + 1
        if fold not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            values = _BYTE_HASH[self.folded if fold else self.data]
            np.cumsum(values * _powers(size, _BASE)[:len(values)], out=sums[1:])
            self._sums[fold] = sums
        sums = self._sums[fold]
        return mix((sums[ends] - sums[starts]) * _powers(size, pow(_BASE, -1, 2**64))[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(*self.spans)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``size`` words, by its first word, and whether the run
        lies within one text."""
        words, rows = self.word_hashes, self.word_rows
        count = max(0, len(words) - size + 1)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total += words[k:k + count] * _PLACE_HASH[k]
        return mix(total), rows[:count] == rows[size - 1:size - 1 + count]

    def count(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Per text, how often it occurs in ``rows``, or the sum of ``weights`` there."""
        found = np.bincount(rows, weights, self.rows)
        return found.astype(np.int64) if weights is None else found

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, its bytes for which the 256-entry table ``wanted`` holds."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(wanted[self.data], out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def byte_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. ``np.unique`` gives the same, but hashes integers first,
    which takes several times as long as sorting them."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return ordered[first]


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.sort(values)
    return is_in(values, distinct(order[1:][order[1:] == order[:-1]]))


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def pieces(texts: pa.Array) -> Iterator[tuple[int, Piece]]:
    """The texts in pieces, each with the place of its first text."""
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + PIECE_ROWS, len(texts))
        yield first, Piece(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def annotate(docs: DataFrame, compute: Callable[[Piece], dict[str, np.ndarray | pa.Array]],
             fields: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with the columns ``fields`` (as DDL) that ``compute``
    returns for the texts. Computed columns replace kept ones of the same name."""
    added = [f.split()[0] for f in fields.split(", ")]
    keep = [c for c in keep if c.lower() not in {a.lower() for a in added}]
    types = docs.select(*map(_quoted, keep)).schema
    schema = ", ".join([*(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in types), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in pieces(batch.column(len(keep))):
                found = compute(piece)
                same = [batch.column(i).slice(first, piece.rows) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*same, *(found[a] if isinstance(found[a], pa.Array) else pa.array(found[a]) for a in added)],
                                                 names=[*keep, *added])

    return docs.select(*map(_quoted, keep), F.col(_quoted(text)).alias("text_")).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keeps: Callable[[Piece], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, for whose texts ``keeps`` is true."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in pieces(batch.column(place)):
                yield batch.slice(first, piece.rows).filter(pa.array(keeps(piece)))

    return docs.mapInArrow(run, docs.schema)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
