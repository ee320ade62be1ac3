"""Periodic runs of words, against a comparison at every period."""

import random

from keyflow.llm import runs


def all_runs(words, min_words=24, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, repeats * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def text_of(draw):
    """Made-up words, most of them in stretches that repeat."""
    words = []
    for _ in range(draw.randint(0, 5)):
        size, letters = draw.choice([1, 2, 3, 9, 13, 40, 90]), draw.choice(["ab", "abcdefghijklmnop"])
        unit = [draw.choice(letters) for _ in range(size)]
        words += [unit[i % size] for i in range(draw.randint(0, 5 * size + 10))]
        if words and draw.random() < 0.3:
            words[draw.randrange(len(words))] = "é"
    return draw.choice([" ", "\n ", "\t"]).join(words) + draw.choice(["", "  "])


def test_runs_match_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "one", *(text_of(draw) for _ in range(500))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in runs.find_runs(table.repartition(4)).collect()}
    assert len(found) == len(texts) and sum(len(r.runs) for r in found.values()) > 200
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = all_runs(words)
        assert [tuple(r) for r in found[i].runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert runs.find_runs(table.limit(0)).count() == 0
