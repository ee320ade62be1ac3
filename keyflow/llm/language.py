"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed character n-grams. The inverse document
frequencies come from all texts that may be learned from; the centroids of a language are
clusters of at most ``per_language`` of its texts, those with the smallest hashes of their
ids. A text farther from its centroid than that cluster's own texts is marked as rejected.
Null texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import Piece, annotate, byte_table, pieces

PER_LANGUAGE = 400
CLUSTERS = 3
UNKNOWN = "und"
_BITS = 12
_SIZES = (2, 3, 4)
_LETTERS = byte_table(bytes([*range(65, 91), *range(97, 123)]))
_GAPS = ~_LETTERS & (np.arange(256) < 0x80)


def _counts(piece: Piece) -> np.ndarray:
    """Per text and slot, the number of n-grams hashed there. Case does not count, and any
    run of other characters than letters counts as one space."""
    slots = 1 << _BITS
    rows = np.repeat(np.arange(piece.rows) * slots, np.diff(piece.bounds))
    gaps = _GAPS[piece.data]
    used = ~gaps
    used[:1] = True
    used[1:] |= ~gaps[:-1]
    data = np.where(gaps, np.uint8(32), piece.folded)
    capital = np.zeros(len(data), bool)  # of the accented Latin letters
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    data = (data + 32 * capital.astype(np.uint8))[used].astype(np.uint32)
    rows = rows[used]
    total = np.zeros(piece.rows * slots)
    code = data
    for size in range(2, max(_SIZES) + 1):
        code = code[:-1] * np.uint32(256) + data[size - 1:]
        if size in _SIZES and len(code):
            hashed = (code * np.uint32(2654435761) + np.uint32(size)) * np.uint32(2246822519) >> np.uint32(32 - _BITS)
            inside = rows[:len(code)] == rows[size - 1:]
            total += np.bincount((rows[:len(code)] + hashed)[inside], minlength=len(total))
    return total.reshape(piece.rows, slots)


def _vectors(piece: Piece, idf: np.ndarray) -> np.ndarray:
    found = np.log1p(_counts(piece)) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _frequencies(batches):
    """The number of texts that hold an n-gram of each slot; slot -1 counts the texts."""
    total = np.zeros((1 << _BITS) + 1, np.int64)
    for batch in batches:
        for _, piece in pieces(batch.column(0)):
            total[1:] += (_counts(piece) > 0).sum(0)
            total[0] += piece.rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total) - 1)), pa.array(total)], names=["slot", "texts"])


def _cluster(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids, and for each the smallest similarity that its own texts have to it."""
    centres = [vectors.mean(0)]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(1).argmin()])
    centres = np.stack(centres)
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    likeness = vectors @ centres.T
    nearest, best = likeness.argmax(1), likeness.max(1)
    return centres, np.array([best[nearest == k].min(initial=1.0) for k in range(len(centres))])


@dataclass
class Centroids:
    idf: np.ndarray
    languages: np.ndarray
    centres: np.ndarray
    floors: np.ndarray

    def predict(self, piece: Piece) -> dict[str, np.ndarray]:
        """Language, similarity and whether the text lies outside its cluster."""
        known = piece.count_bytes(_LETTERS) > 0
        for i in np.flatnonzero(~known & (np.diff(piece.bounds) > 0)):
            text = piece.data[piece.bounds[i]:piece.bounds[i + 1]].tobytes().decode("utf-8", "replace")
            known[i] = any(map(str.isalpha, text))
        if not len(self.languages):
            known[:] = False
            return {"lang_pred": np.full(piece.rows, UNKNOWN, object), "score": np.zeros(piece.rows), "rejected": ~known}
        likeness = _vectors(piece, self.idf) @ self.centres.T
        nearest, best = likeness.argmax(1), likeness.max(1)
        return {"lang_pred": np.where(known, self.languages[nearest], UNKNOWN),
                "score": np.where(known, np.clip(best, 0, 1), 0), "rejected": ~known | (best < self.floors[nearest])}


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, clusters: int = CLUSTERS) -> Centroids:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); rows without language or text
    are skipped."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = (usable.select("text").mapInArrow(_frequencies, "slot bigint, texts bigint")
               .groupBy("slot").agg(F.sum("texts").alias("texts")).orderBy("slot").toPandas())
    texts = counted["texts"].to_numpy(float) if len(counted) else np.zeros((1 << _BITS) + 1)
    idf = np.log((1 + texts[0]) / (1 + texts[1:])) + 0.1

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi")  # per_language rows of each language

    def vectors(piece: Piece) -> dict[str, list]:
        return {"vector": [v.tobytes() for v in _vectors(piece, idf).astype(np.float32)]}

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        centres, floors = _cluster(np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]]), clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "cluster": range(len(centres)),
                             "centre": [c.astype(np.float32).tobytes() for c in centres], "floor": floors})

    found = (annotate(sample, vectors, "vector binary", ["doc_id", "lang"]).groupBy("lang")
             .applyInPandas(centroids, "lang string, cluster int, centre binary, floor double")
             .toPandas().sort_values(["lang", "cluster"]))
    centres = np.frombuffer(b"".join(map(bytes, found["centre"])), np.float32).reshape(-1, 1 << _BITS)
    return Centroids(idf, found["lang"].to_numpy(object), centres, found["floor"].to_numpy(float))


def identify_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` of every document."""
    return annotate(docs, model.predict, "lang_pred string, score double, rejected boolean", ["doc_id"])
