"""Quality classifier: boosted trees over statistics of a document's whole text.

The trees learn from at most ``sample_rows`` labelled documents, those with the smallest
hashes of their ids. Null and empty texts have defined statistics, so they get a score like
any other text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import repetition, trees
from keyflow.llm.texts import Piece, annotate, byte_table, filter_texts, mix

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

_BYTES = {
    "upper": byte_table(bytes(range(65, 91))), "digit": byte_table(b"0123456789"),
    "stop": byte_table(b".!?"), "comma": byte_table(b",;:"), "mark": byte_table(b"!"),
    "line": byte_table(b"\n"), "symbol": byte_table(b"#*$%&|<>"), "link": byte_table(b"/@_=\\{}[]()"),
    "wide": np.arange(256) >= 0x80,
}


def statistics(piece: Piece) -> dict[str, np.ndarray]:
    """For each text, its statistics as a list of numbers."""
    found = repetition.measure(piece)
    words, rows = np.maximum(found["n_words"], 1), piece.word_rows
    size = np.maximum(np.diff(piece.bounds), 1)
    keys = piece.word_hashes ^ mix(np.arange(1, piece.rows + 1, dtype=np.uint64))[rows]
    first = np.unique(keys, return_index=True)[1]
    starts, ends = piece.spans
    length = ends - starts
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    capital = (piece.data[starts] >= 65) & (piece.data[starts] <= 90)
    columns = [
        np.log1p(found["n_words"]), found["word_chars"] / words, piece.count(rows[first]) / words,
        piece.count(rows[first]) / np.sqrt(words), found["n_repeat_words"] / words,
        found["line_share"], found["run_share"], found["n_dup_lines"],
        piece.count(rows, (length <= 3).astype(float)) / words,
        piece.count(rows, (length > 12).astype(float)) / words,
        piece.count(rows, again.astype(float)) / words, piece.count(rows, capital.astype(float)) / words,
        *(piece.count_bytes(table) / size for table in _BYTES.values()),
    ]
    return {"statistics": list(np.stack(columns, 1).astype(np.float64))}


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                sample_rows: int = SAMPLE_ROWS) -> trees.Trees:
    """Learn from the texts of the sampled rows of ``labels`` (``doc_id``, ``quality`` 0 or
    1; rows with null are skipped). ``learn`` says which rows may be learned from."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    usable = usable.where(learn) if learn is not None else usable
    sample = (usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
              .limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_rows at most
    rows = annotate(texts, statistics, "statistics array<double>", ["doc_id", "quality"]).toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    values = np.array(rows["statistics"].tolist(), float).reshape(len(rows), -1 if len(rows) else 1)
    return trees.fit(values, rows["quality"].to_numpy(float))


def _scores(model: trees.Trees, piece: Piece) -> np.ndarray:
    return model.probability(np.stack(statistics(piece)["statistics"]))


def score_quality(docs: DataFrame, model: trees.Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every document."""
    return annotate(docs, lambda piece: {"score": _scores(model, piece)}, "score double", ["doc_id"])


def drop_poor(docs: DataFrame, model: trees.Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    return filter_texts(docs, lambda piece: _scores(model, piece) >= threshold)
