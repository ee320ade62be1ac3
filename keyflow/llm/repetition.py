"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Rolling hashes of several run lengths mark every run that occurs twice or more in its
text; the share of the word characters inside such runs, and inside repeated lines, decides.
Null and empty texts have no words and fail the minimum length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from keyflow.llm.texts import Piece, annotate, byte_table, filter_texts, mix, repeated

MIN_WORDS = 10
MAX_REPEAT_WORDS_PERCENT = 20
#: The largest accepted share of word characters in repeated runs of so many words.
MAX_RUN_SHARE = {5: 0.20, 6: 0.18, 8: 0.15, 10: 0.12}
#: The largest accepted share of characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, run_share double, line_share double")

_SYMBOLS = byte_table(b"#*$%&|<>")
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80


def measure(piece: Piece) -> dict[str, np.ndarray]:
    """The columns ``FIELDS`` for each text; ``run_share`` is that of the run length that
    comes nearest to its limit."""
    starts, ends = piece.spans
    rows = piece.word_rows
    places = np.zeros(len(piece.data) + 1, np.int64)
    np.cumsum(_CHARACTER_STARTS[piece.data], out=places[1:])
    lengths = places[ends] - places[starts]
    n_words, word_chars = piece.count(rows), piece.count(rows, lengths).astype(np.int64)

    salt = mix(np.arange(1, piece.rows + 1, dtype=np.uint64))
    words = piece.hash_spans(starts, ends, fold=False)
    share, worst, n_repeat = np.zeros(piece.rows), np.zeros(piece.rows), np.zeros(piece.rows, np.int64)
    exact = Piece(piece.data, piece.bounds)
    exact.__dict__.update(spans=(starts, ends), word_rows=rows, word_hashes=words)
    for size, limit in MAX_RUN_SHARE.items():
        runs, whole = exact.shingles(size)
        first = np.flatnonzero(whole)
        first = first[repeated(runs[first] ^ salt[rows[first]])]
        inside = np.zeros(len(words), bool)
        for k in range(size):
            inside[first + k] = True
        if size == 5:
            n_repeat = piece.count(rows[inside])
        covered = piece.count(rows[inside], lengths[inside]) / np.maximum(word_chars, 1)
        nearer = covered / limit > worst
        worst, share = np.where(nearer, covered / limit, worst), np.where(nearer, covered, share)

    n_dup_lines, dup_chars = _repeated_lines(piece, places, salt)
    chars = places[piece.bounds[1:]] - places[piece.bounds[:-1]]
    line_share = dup_chars / np.maximum(chars, 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_WORDS_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": piece.count_bytes(_SYMBOLS),
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": ~failed & (worst <= 1) & (line_share <= MAX_LINE_SHARE),
            "run_share": share, "line_share": line_share}


def _repeated_lines(piece: Piece, places: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and their characters."""
    breaks = np.flatnonzero(piece.data == 10)
    starts = np.union1d(piece.bounds[:-1], breaks + 1)
    starts = starts[starts < len(piece.data)]
    ends = np.append(starts[1:], len(piece.data))[:len(starts)]
    ends = ends - ((ends > starts) & (piece.data[np.maximum(ends, 1) - 1] == 10))
    word_starts = piece.spans[0]
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    rows = piece.row_of(starts)
    keys = piece.hash_spans(starts, ends, fold=False) ^ salt[rows]
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return piece.count(rows[later]), piece.count(rows[later], (places[ends] - places[starts])[later])


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and the measures and verdict of its whole text."""
    return annotate(docs, measure, FIELDS, ["doc_id"])


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return filter_texts(docs, lambda piece: measure(piece)["kept"])
