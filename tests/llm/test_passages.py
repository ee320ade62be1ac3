"""Cutting repeated passages, against a search for every string."""

import random

import numpy as np
import pytest

from keyflow.llm import passages
from keyflow.llm.suffixes import suffix_array


def test_suffixes_are_in_order():
    draw = random.Random(1)
    for _ in range(1500):
        text = [draw.randint(0, draw.choice([0, 1, 2, 5])) for _ in range(draw.randint(0, 30))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def held_before(rows, width):
    """The bytes each text keeps, by document."""
    kept = {}
    for doc, text in rows:
        data = (text or "").encode()
        known = {other[k:k + width] for i, t in rows if None not in (i, doc, t) and i < doc
                 for other in [t.encode()] for k in range(len(other) - width + 1)}
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - width + 1):
            gone[k:k + width] |= data[k:k + width] in known
        kept.setdefault(doc, []).append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return kept


@pytest.mark.parametrize("crowd", [passages.CROWD, 2])
def test_cuts_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    draw = random.Random(crowd)
    base = ["".join(draw.choices("abé \n", k=draw.randint(10, 200))) for _ in range(8)]
    texts = ["".join(draw.choice(base)[draw.randint(0, 60):draw.randint(61, 300)] + "".join(draw.choices("xyz", k=draw.randint(0, 9)))
                     for _ in range(draw.randint(0, 6))) for _ in range(60)]
    rows = [(None if i == 7 else i, text) for i, text in enumerate(texts)]
    # nothing, repeated rows and ids, periodic texts, and texts about as long as one string
    rows += [(60, None), (61, ""), (62, "ab" * 400), (63, "ab" * 300 + "c"), (3, texts[5]), (5, texts[5]), (64, "x" * 120), (65, "x" * 49), (66, "x" * 50)]
    found = {}
    for row in passages.cut_repeats(spark.createDataFrame(rows, "doc_id int, text string").repartition(5)).collect():
        found.setdefault(row.doc_id, []).append(bytes(row.kept))
        assert all(a.start + a.length < b.start for a, b in zip(row.cuts, row.cuts[1:]))
    assert {i: sorted(k) for i, k in found.items()} == {i: sorted(k) for i, k in held_before(rows, passages.WIDTH).items()}


def test_no_documents_and_extra_columns(spark):
    table = spark.createDataFrame([(1, "a b" * 30, "x", 1), (2, "a b" * 30, None, 2)], "doc_id bigint, text string, key string, `a.b` int")
    assert [len(r.kept) for r in passages.cut_repeats(table).orderBy("doc_id").collect()] == [90, 0]
    assert passages.cut_repeats(table.limit(0)).count() == 0
