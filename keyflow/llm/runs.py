"""Periodic runs: stretches of words that repeat the same few or many words over and over.

Short periods are found by comparing the words directly with those one period on. The others are
sought at several scales. Inside a run of period p, word sequences of p or more words recur after
exactly p words, and so do those with the smallest hash of their window. Neighbouring equal
minima are therefore one period apart; from such a pair the run is extended both ways.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.texts import Piece, annotate, mix

MIN_WORDS = 24
MIN_REPEATS = 3
_BASE = 0x9E3779B97F4A7C15


class _Words:
    """Hashes of word sequences by prefix sums. Sequences do not cross texts."""

    def __init__(self, piece: Piece):
        self.words = piece.hash_spans(*piece.spans, fold=False)
        self.bounds = np.searchsorted(piece.word_rows, np.arange(piece.rows + 1))
        steps = np.full((2, len(self.words) + 1), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        steps[:, 0] = 1
        self.powers, self.inverse = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(self.words * self.powers[:-1], dtype=np.uint64))

    def equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``first`` equal those from ``second``, which lies behind."""
        one, two = (self.sums[at + size] - self.sums[at] for at in (first, second))
        return one * self.powers[second - first] == two

    def common(self, first: np.ndarray, second: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, are equal from both places on, or before them."""
        low, high = np.zeros_like(most), most.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(first - shift, second - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    step, count = 1, len(values) - size + 1
    while 2 * step <= size:
        values, step = best(values[:-step], values[step:]), 2 * step
    return best(values[:count], values[len(values) - count:])


def _short_periods(words: np.ndarray, text: np.ndarray, longest: int, min_words: int, repeats: int):
    for period in range(1, min(longest, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, bool)
        same[1:-1] = (words[period:] == words[:-period]) & (text[period:] == text[:-period])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(min_words, repeats * period)
        yield starts[long], ends[long], np.full(long.sum(), period)


def _pairs(known: _Words, texts: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, distance and text of neighbouring equal minima of the sequences of ``size`` words."""
    lengths = known.bounds[texts + 1] - known.bounds[texts] - size + 1
    ends = np.cumsum(lengths)
    text = np.repeat(texts, lengths)
    at = np.arange(len(text)) + np.repeat(known.bounds[texts] - ends + lengths, lengths)
    hashes = mix((known.sums[at + size] - known.sums[at]) * known.inverse[at]) ^ mix(text.astype(np.uint64) + np.uint64(1))
    least = _slide(hashes, window, np.minimum)
    # windows over the border of two texts add minima but take none away
    padded = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    chosen = np.flatnonzero(_slide(padded, window, np.maximum) == hashes)
    order = chosen[np.argsort(hashes[chosen], kind="stable")]
    pair = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    first = at[order[pair]]
    return first, at[order[pair + 1]] - first, text[order[pair]]


def runs(piece: Piece, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> tuple[np.ndarray, ...]:
    """Start, end (as words of the piece) and smallest period of every run of at least
    ``min_words`` words and ``repeats`` periods, by start, then period."""
    known = _Words(piece)
    sizes = np.diff(known.bounds)
    period = max(1, min_words // repeats)
    found = list(_short_periods(known.words, piece.word_rows, period, min_words, repeats))
    while len(texts := np.flatnonzero(sizes >= repeats * (period + 1))):
        size = max(period + 1, (repeats * period) // 2)
        window = (repeats - 1) * (period + 1) - size + 1
        first, distance, text = _pairs(known, texts, size, window)
        fits = (distance > period) & (distance <= size)
        first, distance, text = first[fits], distance[fits], text[fits]
        left = known.common(first, first + distance, first - known.bounds[text], back=True)
        right = known.common(first, first + distance, known.bounds[text + 1] - first - distance)
        starts, ends = first - left, first + distance + right
        long = ends - starts >= np.maximum(min_words, repeats * distance)
        found.append((starts[long], ends[long], distance[long]))
        period = size
    starts, ends, periods = (np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.ones(len(starts), bool)  # a run also shows at multiples of its period
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _collapsed(piece: Piece, dropped: np.ndarray) -> pa.Array:
    """The words not ``dropped`` of each text, with one space between them."""
    starts, ends, rows = (values[~dropped] for values in (*piece.spans, piece.word_rows))
    change = np.zeros(len(piece.data) + 2, np.int8)
    change[starts] += 1
    inner = np.append(rows[1:] == rows[:-1], False)[:len(rows)]  # words with another one behind them
    change[ends + inner] -= 1
    taken = np.cumsum(change[:len(piece.data)], dtype=np.int8) > 0
    data = piece.data.copy()
    data[ends[inner]] = 32
    offsets = np.append(0, np.cumsum(taken))[piece.bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), piece.rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[taken].tobytes())])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and smallest period in words, by start, then period) and
    ``collapsed`` (the words without those that a run repeats, joined by spaces) of every document.
    Null texts and texts without words have no runs and collapse to an empty text; repeated rows
    each get their own."""
    def compute(piece: Piece) -> dict[str, pa.Array]:
        starts, ends, periods = runs(piece, min_words, repeats)
        change = np.zeros(len(piece.word_rows) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, ends, -1)
        bounds = np.searchsorted(piece.word_rows, np.arange(piece.rows + 1))
        text = np.searchsorted(bounds, starts, "right") - 1
        fields = pa.StructArray.from_arrays([pa.array(starts - bounds[text]), pa.array(ends - starts), pa.array(periods)],
                                            names=["start", "length", "period"])
        offsets = pa.array(np.searchsorted(text, np.arange(piece.rows + 1)).astype(np.int32))
        return {"runs": pa.ListArray.from_arrays(offsets, fields), "collapsed": _collapsed(piece, np.cumsum(change[:-1]) > 0)}

    return annotate(docs, compute, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", ["doc_id"])
