"""Toxicity classifier: a factorization machine over hashed terms.

The terms of a text are its words and their beginnings, so inflected and decorated forms of
an insult share a term. Of all hashed terms the model keeps every one that points to toxic texts
beyond doubt, each counted once per text, so long texts are not judged by their length. Besides
a weight, every term has a short vector; the products of two vectors score terms that occur
together, such as an insult and the mention of a group. Null and empty texts hold no term and
score as the model's constant says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import Piece, annotate, distinct, mix, pieces

SAMPLE_ROWS = 30_000
THRESHOLD = 0.7
#: The least evidence for a term: the log-likelihood ratio of its texts being toxic more often than others.
EVIDENCE = 16.0
MIN_TEXTS = 4
_SLOT_BITS = 20
_BEGINNINGS = (3, 4, 5, 6, 7, 8)


def _terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The text and the slot of each distinct (text, term), in order."""
    starts, ends = piece.spans
    salt = mix(np.arange(1, piece.rows + 1, dtype=np.uint64))
    once = np.unique(piece.word_hashes ^ salt[piece.word_rows], return_index=True)[1]
    starts, ends, rows = starts[once], ends[once], piece.word_rows[once]
    found = []
    for size in (*_BEGINNINGS, 0):
        long = ends - starts >= size
        at = starts[long]
        hashed = piece.hash_spans(at, at + size if size else ends[long])
        slot = mix(hashed + np.uint64(size)) >> np.uint64(64 - _SLOT_BITS)
        found.append((rows[long] << _SLOT_BITS) + slot.astype(np.int64))
    pairs = distinct(np.concatenate(found))
    return pairs >> _SLOT_BITS, pairs & ((1 << _SLOT_BITS) - 1)


@dataclass
class Machine:
    """``place[slot]`` is the number of a kept term, or that of the empty last one."""

    place: np.ndarray
    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, piece: Piece) -> np.ndarray:
        rows, slots = _terms(piece)
        terms = self.place[slots]
        kept = terms < len(self.weights)
        pairs = distinct(rows[kept] * len(self.weights) + terms[kept])
        rows, terms = np.divmod(pairs, max(1, len(self.weights)))
        total = self.constant + piece.count(rows, self.weights[terms])
        for column in self.vectors.T:
            own = column[terms]
            total += (piece.count(rows, own)**2 - piece.count(rows, own**2)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sample(docs: DataFrame, labels: DataFrame, learn: Column | None, sample_rows: int) -> DataFrame:
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    usable = usable.where(learn) if learn is not None else usable
    sample = (usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
              .limit(sample_rows))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_rows at most


def _count_terms(batches):
    """Per piece, the slots with the number of texts of either label that hold them."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False) > 0
        for first, piece in pieces(batch.column(1)):
            rows, slots = _terms(piece)
            ones = np.bincount(slots, toxic[first:first + piece.rows][rows], 1 << _SLOT_BITS).astype(np.int64)
            all_ = np.bincount(slots, minlength=1 << _SLOT_BITS)
            seen = np.flatnonzero(all_)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(ones[seen]), pa.array(all_[seen])],
                                             names=["slot", "ones", "texts"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                 sample_rows: int = SAMPLE_ROWS, evidence: float = EVIDENCE) -> Machine:
    """Learn from the sampled rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1; rows with
    null are skipped). ``learn`` says which rows may be learned from."""
    sample = _sample(docs, labels, learn, sample_rows)
    totals = sample.groupBy((F.col("toxic") > 0).alias("one")).count().toPandas().set_index("one")["count"]
    n1, n0 = int(totals.get(True, 0)), int(totals.get(False, 0))
    counts = (sample.select("toxic", "text").mapInArrow(_count_terms, "slot bigint, ones bigint, texts bigint")
              .groupBy("slot").agg(F.sum("ones").alias("a"), (F.sum("texts") - F.sum("ones")).alias("b")))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    share = F.lit((n1 + 0.5) / (n1 + n0 + 1))
    ratio = 2 * (F.when(a > 0, a * F.log(a / ((a + b) * share))).otherwise(0.0) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0))
    best = counts.where((a + b >= MIN_TEXTS) & (a > (a + b) * share) & (ratio >= evidence)).select("slot").toPandas()  # 2**20 at most
    slots = np.sort(best["slot"].to_numpy(np.int64))
    place = np.full(1 << _SLOT_BITS, len(slots), np.int32)
    place[slots] = np.arange(len(slots))

    def kept(piece: Piece) -> dict[str, list]:
        rows, found = _terms(piece)
        inside = place[found] < len(slots)
        rows, found = rows[inside], place[found[inside]]
        return {"terms": np.split(found, np.searchsorted(rows, np.arange(1, piece.rows)))}

    rows = annotate(sample, kept, "terms array<int>", ["doc_id", "toxic"]).toPandas().sort_values(["doc_id", "toxic"])
    found = [np.asarray(own, np.int64) for own in rows["terms"]]
    texts = np.repeat(np.arange(len(found)), [len(own) for own in found])
    return Machine(place, *_descend(texts, np.concatenate([*found, np.zeros(0, np.int64)]), len(slots), rows["toxic"].to_numpy(float)))


def _descend(texts: np.ndarray, held: np.ndarray, terms: int, labels: np.ndarray, width: int = 4, steps: int = 300, rate: float = 0.03,
             ridge: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Constant, weights and vectors by Adam on the ridge-penalised logistic loss. Text ``texts[i]`` holds
    term ``held[i]``."""
    rows = len(labels)
    one = (labels.sum() + 1) / (rows + 2)
    shares = np.where(labels > 0, np.sqrt((1 - one) / one), 1) / max(rows, 1)  # toxic texts are rare
    start = np.random.default_rng(1).normal(0, 0.01, (width, terms))
    values = np.concatenate([[np.log(one / (1 - one))], np.zeros(terms), start.ravel()])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if len(held) else 1):
        weights, vectors = values[1:terms + 1], values[terms + 1:].reshape(width, terms)
        sums = np.stack([np.bincount(texts, v[held], rows) for v in vectors])
        own = weights - (vectors**2).sum(0) / 2  # a term does not meet itself
        total = values[0] + np.bincount(texts, own[held], rows) + (sums**2).sum(0) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) * shares
        back = np.bincount(held, error[texts], terms)
        met = np.stack([np.bincount(held, (error * s)[texts], terms) for s in sums])
        slope = np.concatenate([[error.sum()], back + ridge * weights, (met - back * vectors + ridge * vectors).ravel()])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return float(values[0]), values[1:terms + 1], values[terms + 1:].reshape(width, terms).T


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for likelier toxic text) of every document."""
    return annotate(docs, lambda piece: {"score": model.probability(piece)}, "score double", ["doc_id"])
