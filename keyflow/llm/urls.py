"""URL filters: host and path rules, and a character language model for the rest.

A rule names a host and the beginning of a path; it fits the host with all its subdomains, and
the longest fitting rule decides. URLs that no rule fits are judged by two smoothed
variable-order Markov models of characters, one of the URLs that rules allow and one of those
they block. The difference of the log-likelihoods per character is compared with a threshold
calibrated on a fifth of the decided URLs, which the models do not learn from.

URLs that are null or hold no ``://`` have an empty host and path, fit no rule and get the
model's verdict on an empty text. If no URL is blocked, or none allowed, all others are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import Piece, annotate, mix, pieces

ORDER = 4
PRIOR = 2.0
_BITS = 18
_BINS = 400
_RANGE = 4.0
_CAPITALS = "".join(map(chr, range(65, 91)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both empty if it has none."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (such as ``example.com/en/``) that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, beginning = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + beginning)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grams(piece: Piece) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``ORDER + 1`` bytes: the end of each run and its slot."""
    data = piece.data.astype(np.uint64)
    rows = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
    code, found = np.zeros(len(data) + 1, np.uint64), []
    for size in range(1, ORDER + 2):
        code = code[:-1] * np.uint64(257) + data[size - 1:] + np.uint64(1)
        if not len(code):
            break
        inside = np.flatnonzero(rows[:len(code)] == rows[size - 1:])
        slots = (mix(code[inside] + np.uint64(size << 56)) >> np.uint64(64 - _BITS)).astype(np.int64)
        found.append((inside + size - 1, slots + ((size - 1) << _BITS)))
    return found


def _count(batches):
    """Occurrences of each slot in allowed URLs and, beyond them, in blocked ones."""
    size = (ORDER + 1) << _BITS
    total = np.zeros(2 * size, np.int64)
    for batch in batches:
        blocked = batch.column(0).to_numpy(zero_copy_only=False)
        for first, piece in pieces(batch.column(1)):
            byte_blocked = np.repeat(blocked[first:first + piece.rows], np.diff(piece.bounds))
            for ends, slots in _grams(piece):
                total += np.bincount(slots + byte_blocked[ends] * size, minlength=2 * size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["slot", "n"])


@dataclass
class UrlModel:
    counts: np.ndarray
    threshold: float = 0.0

    def difference(self, piece: Piece) -> np.ndarray:
        """Log-likelihood per character as an allowed URL less that as a blocked one."""
        grams, total = _grams(piece), np.zeros(piece.rows)
        for sign, counts in zip((1, -1), self.counts, strict=True):
            chance = np.full(len(piece.data), 1 / 256)
            seen = np.full(len(piece.data), counts[:1 << _BITS].sum())
            for ends, slots in grams:
                # a longer context counts for more the more often it was seen
                found = counts[slots]
                chance[ends] = (found + PRIOR * chance[ends]) / (seen[ends] + PRIOR)
                after = np.zeros(len(seen))
                after[ends[ends + 1 < len(seen)] + 1] = found[ends + 1 < len(seen)]
                seen = after
            total += sign * np.add.reduceat(np.append(np.log(chance), 0.0), piece.bounds[:-1]) * (np.diff(piece.bounds) > 0)
        return total / np.maximum(np.diff(piece.bounds), 1)


def fit_urls(decided: DataFrame) -> UrlModel:
    """Learn from ``decided`` (``url``, ``blocked``), over all its rows."""
    decided = decided.where(F.col("url").isNotNull()).select(F.col("blocked").cast("int").alias("blocked"), "url")
    test = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    rows = (decided.where(~test).mapInArrow(_count, "slot bigint, n bigint")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())  # at most one row for each slot
    counts = np.zeros(2 * (ORDER + 1) << _BITS)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"]
    model = UrlModel(counts.reshape(2, -1))

    def bins(piece: Piece) -> dict[str, np.ndarray]:
        scaled = (model.difference(piece) / _RANGE + 0.5) * _BINS
        return {"bin": np.clip(scaled, 0, _BINS - 1).astype(np.int64)}

    tested = (annotate(decided.where(test), bins, "bin bigint", ["blocked"], "url")
              .groupBy("blocked", "bin").count().toPandas())
    by = np.zeros((2, _BINS + 1))
    by[tested["blocked"].to_numpy(np.int64), tested["bin"].to_numpy(np.int64) + 1] = tested["count"]
    shares = by.cumsum(1) / np.maximum(by.sum(1, keepdims=True), 1)
    if (by.sum(1) > 0).all() and (model.counts.sum(1) > 0).all():
        gains = shares[1] - shares[0]  # blocked URLs below the threshold less allowed ones there
        best = np.flatnonzero(gains >= gains.max() - 1e-9)
        model.threshold = float((best[len(best) // 2] / _BINS - 0.5) * _RANGE)
    else:
        model.threshold = -np.inf
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's
    ``difference`` for every page. ``rules`` maps each rule to its verdict."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    model = fit_urls(pages.where(F.col("rule").isNotNull()).select("url", blocked.alias("blocked")))
    judged = annotate(pages, lambda piece: {"difference": model.difference(piece)}, "difference double",
                      ["page_id", "host", "path", "rule"], "url")
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(verdict, F.when(F.col("difference") >= model.threshold, "allow").otherwise("block")).alias("verdict"),
                         "difference")
