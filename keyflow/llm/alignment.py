"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes.

Both token sequences of a text are walked together. At the current shift between the two indexes,
ends are compared in steps that double while they agree, which jumps stretches where the
tokenizers cut alike. Where they differ, both sides advance to their next common end; the tokens
between form a group, and the walk goes on at the new shift.

No token of either vocabulary reaches from a word into the space after it. So a text is aligned word
by word, and a word that comes again is not aligned again.

Documents are handled in blocks. A block lists its linked pairs of ids once, so counts over the
whole corpus come back as one short table a block, however large the corpus or common a pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.llm.texts import distinct, pieces

#: How byte-level vocabularies of this family cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two words, where every text can be cut.
_WORD_END = re.compile(r" (?=\S)(?<=\S )")
_BLOCK_LINKS = 3_000_000
_MOST_CHARACTERS = 4_000_000
_NEAR = 8


class Vocabulary:
    """``encode`` gives the ids of texts with a space put before them, ``names`` the bytes of each id."""

    def __init__(self, names: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.names, self.encode = names, encode
        self.lengths = np.array([len(n) for n in names], np.int64)
        digits = [str(i).encode() for i in range(len(names))]
        self.digits = np.zeros((len(names), max(map(len, digits)) + 1), np.uint8)
        for row, own in zip(self.digits, digits, strict=True):
            row[:len(own)] = list(own)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from its JSON file; ids must follow the order of the merges."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["id"] for t in content.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
    names = [b""] * (max([*ranks.values(), *special]) + 1)
    for name, i in ranks.items():
        names[i] = name
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(names, lambda texts: [coder.encode_ordinary(" " + t) for t in texts])


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model with byte fallback that puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces_ = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces_):
        raise ValueError(f"{path} has pieces that reach over the end of a word")
    names = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_)]

    return Vocabulary(names, lambda texts: model.encode(texts, num_threads=1))


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups of tokens other than one to one: first and end index in ``a``, then in ``b``. Both list the
    ends of the tokens in bytes and have the same last end."""
    a, b, found, i, j = [*a, -1], [*b, -2], [], 0, 0
    while True:
        x, y, near = a[i], b[j], _NEAR
        while x == y:  # at this shift the tokens end alike
            i, j, near = i + 1, j + 1, near - 1
            if not near:
                step = near = _NEAR
                while step >= _NEAR:  # look twice as far each time
                    if a[i:i + step] == b[j:j + step]:
                        i, j, step = i + step, j + step, 2 * step
                    else:
                        step //= 2
            x, y = a[i], b[j]
        if x < 0:
            return found
        first, second = i, j
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        found.append((first, i, second, j))


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges, which do not overlap."""
    change = np.zeros(size + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    return np.cumsum(change[:-1]) > 0


class Aligned:
    """The tokens of some texts, those of all texts one after the other: ids, ends in bytes, whether
    a token ends its group, and bounds of the texts for both vocabularies."""

    def __init__(self, texts: list[str], first: Vocabulary, second: Vocabulary):
        both = [first.encode(texts), second.encode(texts)]
        given = [b"".join(map(second.names.__getitem__, ids)) for ids in both[1]]
        for k, (text, data) in enumerate(zip(texts, given, strict=True)):
            if data != b" " + text.encode():
                both[0][k] = both[1][k] = []  # the pieces do not give the text back
        self.bounds = [np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64)) for ids in both]
        self.ids = [np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1]) for ids, bounds in zip(both, self.bounds, strict=True)]
        self.ends = [np.cumsum(v.lengths[ids]) for v, ids in zip((first, second), self.ids, strict=True)]
        # both end together at the end of each text, so no group reaches into the next
        irregular = np.array(irregular_groups(*(e.tolist() for e in self.ends)), np.int64).reshape(-1, 4)
        self.last = [~_inside(irregular[:, 2 * side], irregular[:, 2 * side + 1] - 1, len(ids)) for side, ids in enumerate(self.ids)]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the texts, and for every link both ids in one number."""
        ends = distinct(np.concatenate(self.ends))  # each part between two ends links one pair
        a, b = (ids[np.searchsorted(own, ends)] for ids, own in zip(self.ids, self.ends, strict=True))
        return np.searchsorted(ends, np.append(0, self.ends[0])[self.bounds[0]], "right"), (a << 32) + b

    def written(self, first: Vocabulary, second: Vocabulary) -> list[bytes]:
        """Per text, its groups as ``a1,a2|b1;a3|b2,b3``."""
        group = [np.append(0, np.cumsum(last)[:-1])[:len(last)] for last in self.last]
        other = [np.searchsorted(group[1], group[0]), np.searchsorted(group[0], group[1], "right")]
        width = max(first.digits.shape[1], second.digits.shape[1])
        rows = np.zeros((len(group[0]) + len(group[1]), width), np.uint8)
        for side, vocabulary in enumerate((first, second)):
            at = np.arange(len(group[side])) + other[side]
            rows[at, :vocabulary.digits.shape[1]] = vocabulary.digits[self.ids[side]]
            rows[at, -1] = np.where(self.last[side], b"|;"[side], ord(","))
        written = rows != 0
        data = rows[written].tobytes()
        ends = np.append(0, np.cumsum(written.sum(1)))[self.bounds[0] + self.bounds[1]].tolist()
        return [data[start:max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]


class Words:
    """Aligned words. Each has its numbers of tokens, its groups as ``Aligned.written`` gives them, and
    the bytes of its links; all are empty if the tokens do not give the word back."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.first, self.second = first, second
        self.known: dict[str, tuple[int, int, bytes, bytes]] = {}
        self.characters = 0

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """For each text the same as for a word, with the links as an array."""
        texts = [_WORD_END.split(t) if t else [] for t in texts]
        if self.characters > _MOST_CHARACTERS:
            self.known.clear()
            self.characters = 0
        if new := list(set(chain.from_iterable(texts)).difference(self.known)):
            found = Aligned(new, self.first, self.second)
            bounds, pairs = found.links()
            links = [pairs[start:end].tobytes() for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            sizes = [np.diff(b).tolist() for b in found.bounds]
            self.known.update(zip(new, zip(*sizes, found.written(self.first, self.second), links, strict=True), strict=True))
            self.characters += sum(map(len, new))
        for words in texts:
            n_a, n_b, written, links = zip(*map(self.known.__getitem__, words), strict=True) if words else ((0,),) * 4
            if not all(n_a):
                yield 0, 0, b"", np.zeros(0, np.int64)
            else:
                yield sum(n_a), sum(n_b), b";".join(written), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def _words(first_path: str, second_path: str) -> Words:
    return Words(byte_vocabulary(first_path), piece_vocabulary(second_path))


_ROWS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                   ("groups_sha256", pa.string()), ("links", pa.binary()),
                   ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())])))])
_ROW_TYPES = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary, "
              "pairs array<struct<pair: bigint, docs: bigint>>")


def _align(first_path: str, second_path: str):
    """Rows for the documents of each block, and one row with the linked pairs of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(first_path, second_path)
        number, rows, links = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for start, piece in pieces(batch.column(1)):
                same = batch.slice(start, piece.rows)
                n_a, n_b, written, own = zip(*words.align(same.column(1).to_pylist()), strict=True)
                n_links = np.array([len(pairs) for pairs in own])
                digests = [sha256(groups).hexdigest() if groups else "" for groups in written]
                rows.append([same.column(0), *map(pa.array, (n_a, n_b, np.add(n_a, n_b) - n_links, n_links, digests))])
                links += own
                if sum(map(len, links)) > _BLOCK_LINKS:
                    yield _block(number, rows, links)
                    number, rows, links = number + 1, [], []
        if rows:
            yield _block(number, rows, links)
    return run


def _block(number: int, rows: list[list[pa.Array]], links: list[np.ndarray]) -> pa.RecordBatch:
    coded = pa.array(np.concatenate(links)).dictionary_encode()
    names = coded.dictionary
    places = [np.sort(p) for p in np.split(coded.indices.to_numpy(), np.cumsum([len(own) for own in links])[:-1])]
    docs = np.bincount(np.concatenate([distinct(p) for p in places]), minlength=len(names))
    packed = [pa.compress(np.diff(p, prepend=np.int32(0)).tobytes(), "zstd", asbytes=True) for p in places]
    columns = [pa.concat_arrays(c) for c in zip(*rows, strict=True)]
    pairs = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.StructArray.from_arrays([names, pa.array(docs)], names=["pair", "docs"]))
    size = len(places)
    columns = [pa.array(np.full(size, number)), *columns, pa.array(packed, pa.binary()), pa.nulls(size, _ROWS.field("pairs").type)]
    last = [pa.array([number]), *(pa.nulls(1, c.type) for c in columns[1:-1]), pairs]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([c, own]) for c, own in zip(columns, last, strict=True)], schema=_ROWS)


def _look_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds the corpus counts of a block's pairs up for each of its documents."""
    pairs = pairs.sort_by("place")
    counts, best = pairs["count"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
    n_best, total = [], []
    for packed, size in zip(docs["links"].to_pylist(), docs["n_links"].to_pylist(), strict=True):
        places = np.cumsum(np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True), np.int32)) if size else np.zeros(0, np.int64)
        n_best.append(int(best[places].sum()))
        total.append(int(counts[places].sum()))
    return (docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            .append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64())))


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level vocabulary (JSON file) and a SentencePiece model, both given paths
    that executors can read. Returns two tables:

    * the documents: ``doc_id`` (an integer), numbers of tokens (``n_a``, ``n_b``), groups and links,
      ``groups_sha256``, and over the links ``n_best`` (those whose pair is the most frequent of its first
      id) and ``count_sum`` (of the pairs' counts);
    * the pairs of ids: ``a``, ``b``, ``count`` (documents that link them) and ``best``.

    Null and empty texts, and those that the tokens do not give back byte by byte, have no tokens.
    Every row counts as a document of its own.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInArrow(_align(first_path, second_path), _ROW_TYPES))
    listed = found.where("pairs IS NOT NULL").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "own")).select("of_block", "place", "own.*")
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = stored(counts.join(most, "a").select("pair", "a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "count", (F.col("count") == F.col("most")).alias("best")))
    known = listed.join(counts.select("pair", "count", "best"), "pair").select("of_block", "place", "count", "best")
    aligned = (found.where("pairs IS NULL").groupBy("block").cogroup(known.groupBy("of_block"))
               .applyInArrow(_look_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"))
    return aligned, counts.drop("pair")
