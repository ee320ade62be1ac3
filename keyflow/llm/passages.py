"""Suffix-array deduplication: cut byte strings that a document with a smaller id holds too.

The key of a string of ``width`` bytes is the smallest hash of the short strings in it. Strings
side by side mostly have the same key and travel as one fragment, so a text takes few rows,
and equal strings meet wherever they stand:

1. Fragments are compared by key and hash. Those that a smaller document holds in full are
   cut; those whose key no other document has stay.
2. Different fragments of one key meet in one task. There a suffix array brings equal strings
   together, and each is cut where a smaller document among its neighbours holds it.

Every task first compares the fragments of its own rows and asks only for the smallest
document of each, so a passage that a third of all documents share takes a few rows a task.
Keys with very many different fragments are looked up string by string instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.llm.suffixes import suffix_array
from keyflow.llm.texts import Piece, mix, pieces, repeated

WIDTH = 50
#: Keys with more different fragments are looked up string by string.
CROWD = 20_000
_GRAM = 20
_LONGEST = 256  # strings in one fragment
_BLOCK_ROWS = 1_000_000
_BLOCK_BYTES = 1 << 20


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _least(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document of the rows with its value."""
    order = np.argsort(values)
    first = _run_starts(values[order])
    least = np.empty(len(values), np.int64)
    if len(values):
        sizes = np.diff(np.append(first, len(values)))
        least[order] = np.repeat(np.minimum.reduceat(docs[order], first), sizes)
    return least


def _merge(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each stretch of overlapping or touching spans, and where it ends. Rows of
    an owner stand together, with rising starts and ends; a smaller start begins anew."""
    new = np.ones(len(starts), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1])
    return np.flatnonzero(new), ends[np.append(new[1:], True)[:len(new)]]


def _fragments(piece: Piece, width: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, end, key and hash of every fragment, in order."""
    count = len(piece.data) - width + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(piece.data) - _GRAM + 1)
    least, step = piece.hash_spans(at, at + _GRAM, fold=False), 1
    while 2 * step <= width - _GRAM + 1:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    keys = np.minimum(least[:count], least[len(least) - count:])
    text = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
    whole = text[:count] == text[width - 1:]
    first = _run_starts(keys, text[:count], whole)
    sizes = np.diff(np.append(first, count))[whole[first]]
    first = first[whole[first]]
    parts = -(-sizes // _LONGEST)
    step = _ranges(np.zeros_like(parts), parts) * _LONGEST
    starts = np.repeat(first, parts) + step
    ends = starts + np.minimum(np.repeat(sizes, parts) - step, _LONGEST) + width - 1
    text = text[starts]
    return text, starts - piece.bounds[text], ends - piece.bounds[text], keys[starts], piece.hash_spans(starts, ends, fold=False)


def _ask(width: int):
    """One row for every fragment that may stand in a smaller document of another task. Parts to
    cut that are certain come without ``content``, under any key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            docs, twins = (batch.column(i).to_numpy() for i in (0, 1))
            for first, piece in pieces(batch.column(2)):
                text, *rest = _fragments(piece, width)
                block.append((docs[first + text], twins[first + text], *rest))
                held += len(text)
                if held > _BLOCK_ROWS:
                    yield _questions(block)
                    block, held = [], 0
        if held:
            yield _questions(block)
    return run


def _questions(block: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    docs, twins, starts, ends, keys, content = (np.concatenate(c) for c in zip(*block, strict=True))
    gone = _least(keys ^ mix(content), docs) < docs
    cut = np.flatnonzero(gone)
    first, cut_ends = _merge((docs[cut] << 24) + twins[cut], starts[cut], ends[cut])
    rows = np.concatenate([np.flatnonzero(~gone), cut[first]])
    sure = np.arange(len(rows)) >= len(rows) - len(first)
    ends = np.concatenate([ends[~gone], cut_ends])
    content = (content[rows] >> np.uint64(33)).astype(np.int32)
    keys = (keys[rows] >> np.uint64(16)).view(np.int64)  # enough to part them; content tells them apart
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[rows]), pa.array(twins[rows]), pa.array(starts[rows].astype(np.int32)),
         pa.array((ends - starts[rows]).astype(np.int32)), pa.array(keys), pa.array(content, mask=sure)],
        names=["doc_id", "twin", "start", "length", "key", "content"])


def _whole(texts: pa.Array) -> Piece:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Piece(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def _send(width: int):
    """The bytes of the open fragments of each text. Those of crowded keys are sent string by
    string under the hash of the string, where the strings of a task meet first; parts to cut
    that are certain come without ``fragment``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch.column(3)))
            for first, piece in pieces(batch.column(2)):
                yield _sent(batch.slice(first, piece.rows), piece, width)
    return run


def _sent(texts: pa.RecordBatch, piece: Piece, width: int) -> pa.RecordBatch:
    asks = texts.column(3)
    text = np.repeat(np.arange(piece.rows), pa.compute.list_value_length(asks).to_numpy())
    starts, lengths, keys, crowded = (c.to_numpy(zero_copy_only=False) for c in asks.flatten().flatten())
    starts, lengths = starts.astype(np.int64), lengths.astype(np.int64)
    strings = lengths[crowded] - width + 1
    single = _ranges(starts[crowded], strings)
    text = np.concatenate([text[~crowded], np.repeat(text[crowded], strings)])
    starts = np.concatenate([starts[~crowded], single])
    lengths = np.concatenate([lengths[~crowded], np.full(len(single), width)])
    at = piece.bounds[text] + starts
    docs, twins = (texts.column(i).to_numpy()[text] for i in (0, 1))
    keys, gone = np.concatenate([keys[~crowded], np.zeros(len(single), np.int64)]), np.zeros(len(text), bool)
    if len(single):
        alone = slice(len(text) - len(single), None)
        hashes = piece.hash_spans(at[alone], at[alone] + width, fold=False)
        keys[alone], gone[alone] = hashes.view(np.int64), _least(hashes, docs[alone]) < docs[alone]
    data = piece.data[_ranges(at[~gone], lengths[~gone])].tobytes()
    bounds = np.zeros(len(text) + 1, np.int32)
    np.cumsum(np.where(gone, 0, lengths), out=bounds[1:])
    fragments = pa.Array.from_buffers(
        pa.binary(), len(text), [pa.py_buffer(np.packbits(~gone, bitorder="little")), pa.py_buffer(bounds), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(docs), pa.array(twins), pa.array(starts.astype(np.int32)), pa.array(lengths.astype(np.int32)), pa.array(keys), fragments],
        names=["doc_id", "twin", "start", "length", "key", "fragment"])


def _match(width: int):
    """The parts to cut of fragments that come sorted by key; whole keys form a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            sure = batch.filter(pa.compute.is_null(batch.column(5)))
            yield sure.select([0, 1, 2, 3])
            held.append(batch.filter(pa.compute.is_valid(batch.column(5))))
            if sum(b.nbytes for b in held) > _BLOCK_BYTES:
                block = pa.concat_batches(held)
                last = int(_run_starts(block.column(4).to_numpy())[-1])
                yield _cuts(block.slice(0, last), width)
                held = [block.slice(last)]
        if held:
            yield _cuts(pa.concat_batches(held), width)
    return run


def _stretches(piece: Piece, names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of the texts that may repeat: those whose short strings all occur twice or more
    under the text's name. Returns their first bytes, numbers of strings and texts."""
    at, place = (np.arange(max(0, len(piece.data) - size + 1)) for size in (_GRAM, width))
    text = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
    grams = piece.hash_spans(at, at + _GRAM, fold=False) ^ mix(names)[text[:len(at)]]
    single = np.append(0, np.cumsum(~repeated(grams)))
    place = place[(text[place] == text[place + width - 1]) & (single[place + width - _GRAM + 1] == single[place])]
    first = _run_starts(place - np.arange(len(place)), text[place])
    return place[first], np.diff(np.append(first, len(place))), text[place[first]]


def _cuts(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """The parts to cut of the fragments in ``block``."""
    piece, docs, names = _whole(block.column(5)), block.column(0).to_numpy(), block.column(4).to_numpy().view(np.uint64)
    starts, sizes, owner = _stretches(piece, names, width)
    _, kind, of = np.unique(piece.hash_spans(starts, starts + sizes + width - 1, fold=False), return_index=True, return_inverse=True)
    holder = np.full(len(kind), np.iinfo(np.int64).max)
    np.minimum.at(holder, of, docs[owner])

    lengths = sizes[kind] + width - 1
    bases = np.cumsum(lengths) - lengths
    kinds = Piece(piece.data[_ranges(starts[kind], lengths)], np.append(bases, lengths.sum()))
    least = np.repeat(holder, lengths)  # by first byte of a string: the smallest document that holds it
    ordered, equal = _sorted_strings(kinds.data, *_stretches(kinds, names[owner[kind]], width)[:2], width)
    if len(ordered):
        runs = np.flatnonzero(~equal)
        least[ordered] = np.repeat(np.minimum.reduceat(least[ordered], runs), np.diff(np.append(runs, len(ordered))))

    stretch = np.repeat(np.arange(len(of)), sizes)
    gone = np.flatnonzero(least[_ranges(bases[of], sizes)] < docs[owner[stretch]])
    fragment, begins = owner[stretch[gone]], _ranges(starts, sizes)[gone]
    rows, ends = _merge(fragment, begins, begins + width)
    fragment, begins = fragment[rows], begins[rows]
    taken = block.take(pa.array(fragment))
    offset = taken.column(2).to_numpy() + begins - piece.bounds[fragment]
    return pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(offset.astype(np.int32)), pa.array((ends - begins).astype(np.int32))],
                                      names=["doc_id", "twin", "start", "length"])


def _sorted_strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes of the strings of some stretches of ``data`` in the order of the strings, and
    whether each string equals the one before it."""
    lengths = sizes + width  # with a mark behind each stretch
    places = _ranges(starts, lengths)
    joined = np.zeros(len(places), np.int16)
    marks = np.zeros(len(places), bool)
    marks[np.cumsum(lengths) - 1] = True
    joined[~marks] = data[places[~marks]].astype(np.int16) + 1
    begins = np.zeros(len(places), bool)
    begins[_ranges(np.cumsum(lengths) - lengths, sizes)] = True
    ordered = suffix_array(joined)
    ordered = ordered[begins[ordered]]
    equal = np.ones(len(ordered), bool)
    equal[:1] = False
    for k in range(width):
        equal[1:] &= joined[ordered[1:] + k] == joined[ordered[:-1] + k]
    return places[ordered], equal


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, cuts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
        spans, kept = [], []
        for text, own in zip(texts, cuts, strict=True):
            data, merged, at, parts = text.as_buffer() if text.is_valid else b"", [], 0, []
            for start, length in sorted((c["start"], c["length"]) for c in own or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], start + length)
                else:
                    merged.append([start, start + length])
            for start, end in merged:
                parts.append(data[at:start])
                at = end
            parts.append(data[at:])
            spans.append([{"start": start, "length": end - start} for start, end in merged])
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "cuts", "kept"])


def _compare(texts: DataFrame, width: int) -> DataFrame:
    """Parts to cut that are certain, and with their ``key`` the fragments still to be compared."""
    asked = texts.where("doc_id IS NOT NULL").mapInArrow(
        _ask(width), "doc_id bigint, twin int, start int, length int, key bigint, content int")
    by_key, by_content = Window.partitionBy("key"), Window.partitionBy("key", "content")
    asked = asked.withColumns({"holder": F.min("doc_id").over(by_content)}).withColumns({
        "shared": F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key), "mixed": F.min("content").over(by_key) < F.max("content").over(by_key),
        "crowded": F.count("*").over(by_key) > CROWD})
    sure = F.col("content").isNull() | (F.col("holder") < F.col("doc_id"))
    return stored(asked.where(sure | (F.col("shared") & F.col("mixed")))
                   .select("doc_id", "twin", "start", "length", F.when(~sure, F.col("key")).alias("key"), "crowded"))


def cut_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``cuts`` (first byte and length of each part to cut, in order) and ``kept`` (the
    other bytes) of every document. A byte is cut if it lies in a string of ``width`` bytes that
    also starts in a document with a smaller ``doc_id``, an integer. Null texts are empty.
    Rows that share a ``doc_id`` do not cut each other; rows without one stay whole."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.shiftrightunsigned(F.xxhash64("text"), 40).cast("int").alias("twin"), F.col("text").cast("string").alias("text"))
    found = _compare(texts, width)
    asks = found.where("key IS NOT NULL").groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "length", "key", "crowded")).alias("asks"))
    sent = (texts.join(asks, ["doc_id", "twin"], "left")
            .mapInArrow(_send(width), "doc_id bigint, twin int, start int, length int, key bigint, fragment binary"))
    cuts = sent.repartition("key").sortWithinPartitions("key").mapInArrow(_match(width), "doc_id bigint, twin int, start int, length int")
    cuts = cuts.unionByName(found.where("key IS NULL").select("doc_id", "twin", "start", "length"))
    cuts = cuts.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "length")).alias("cuts"))
    return (texts.join(cuts, ["doc_id", "twin"], "left").select("doc_id", "text", "cuts")
            .mapInArrow(_keep, "doc_id bigint, cuts array<struct<start: int, length: int>>, kept binary"))
