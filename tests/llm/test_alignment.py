"""Token alignment, against the overlaps of the tokens as spans of bytes."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from keyflow.llm import alignment


def spans(ids, names):
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(names[i]), i))
        at += len(names[i])
    return found


@pytest.mark.parametrize("block", [alignment._BLOCK_LINKS, 5_000])
def test_alignment_matches_brute_force(spark, data_root, monkeypatch, block):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    monkeypatch.setattr(alignment, "_BLOCK_LINKS", block)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer, model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    names = [alignment.byte_vocabulary(paths[0]).names, alignment.piece_vocabulary(paths[1]).names]

    # nothing, loose spaces, a character that stands for a space, control strings, and other scripts
    odd = [None, "", " ", "  x ", "a \n b\n \n\tc", "x▁y", "<s> <|endoftext|> hi", "日本語 ünï \x00 ", "a  b   c", "don't it's 12345 :-)", "a" * 3000]
    odd += ["\n", "x ", "x  ", "a\n \tb", "a \x1cb", "a\u0085 b", "a \xa0b \u3000c", "good x▁y good", "a \u0301b", "good good", "good\ngood"]
    rows = odd + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    counts, links, expected = Counter(), {}, {}
    for i, text in enumerate(rows):
        a, b = (spans(ids, n) for ids, n in zip((tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text or "")), names))
        if not text or b"".join(names[1][k] for *_, k in b) != f" {text}".encode():
            links[i], expected[i] = [], (0, 0, 0, "")
            continue
        links[i], first = [], 0
        for start, end, k in a:
            while b[first][1] <= start:
                first += 1
            links[i] += [(k, other) for s, _, other in b[first:first + end - start + 1] if s < end]
        groups, begin = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(k) for s, _, k in side if begin <= s < end) for side in (a, b)))
            begin = end
        expected[i] = (len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest())
        counts.update(set(links[i]))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(count, best.get(a, 0))

    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").repartition(3)
    docs, pairs = alignment.align_tokens(table, *paths)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256) for r in docs.collect()} == expected
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in docs.collect()} == {
        i: (len(own), sum(counts[k] == best[k[0]] for k in own), sum(counts[k] for k in own)) for i, own in links.items()}
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {k: (n, n == best[k[0]]) for k, n in counts.items()}
    assert alignment.align_tokens(table.limit(0), *paths)[0].count() == 0


def test_words_that_come_again_are_aligned_once():
    asked = []

    def encode(texts):
        asked.extend(texts)
        return [list(f" {t}".encode()) for t in texts]

    letters = alignment.Vocabulary([bytes([b]) for b in range(256)], encode)
    found = list(alignment.Words(letters, letters).align(["to be or not to be", None, "be to", "", "to  be"]))
    assert sorted(asked) == sorted(2 * ["to", "be", "or", "not", "to  be"])
    assert [(n_a, n_b, len(links)) for n_a, n_b, _, links in found] == [(n, n, n) for n in (19, 0, 6, 0, 7)]
    assert found[2][2] == b";".join(b"%d|%d" % (c, c) for c in b" be to")
