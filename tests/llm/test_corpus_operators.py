"""The corpus operators on small tables with odd rows, against brute force where it exists."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflow.llm import (chat, contamination, language, licenses, mixing, quality, repetition, similar, toxicity, urls)
from keyflow.llm.texts import pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept int, taken string"


def prose(seed, words=80):
    """Made-up words for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ba", "ko", "ri", "tu", "ne", "So"], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1), prose(2, 60)
    words = base.split()
    near = " ".join([*words[:40], "other", *words[41:]])
    odd = [None, "", " \t\n", "one", "one", "two words", "Ünï cödé wörds", "!!! ???", "a\x00b c", "line\n\nline\nline\n"]
    copies = [base, base, near, near.upper(), " ".join(words[:60]), " ".join(words[20:])]
    shared = [f"{prose(10 + i, 70)} {passage} {prose(30 + i, 70)}" for i in range(5)]
    return [*odd, *copies, *shared, prose(3, 60_000), "x " * 5000, *(prose(50 + i) for i in range(10))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["xx", None, "yy"][i % 3], ["b", "a", None, "b"][i % 4], None, "s", 1, "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_repetition_counts_match_brute_force(docs, texts):
    found = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_filters_keep_rows_unchanged(docs, texts):
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} == {"s"}
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {r.doc_id for r in repetition.repetition_report(docs).where("kept").collect()} and len(ids) >= 15


def test_links_match_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_documents(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = similar.drop_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == docs.columns


def test_texts_of_one_template_do_not_all_meet(spark):
    # made-up texts of 100 shared and 20 own words, too few shared ones for a link
    rows = [(i, f"{prose(5, 100)} {prose(1000 + i, 20)}") for i in range(300)]
    rows += [(300 + i, f"{prose(5, 100)} {prose(1000 + i, 20)} {prose(9000 + i, 1)}") for i in range(5)]
    shared = spark.createDataFrame([(7, (i, 116, 20), i) for i in range(1000)], "shingle bigint, own struct<key: bigint, size: int, place: int>, root bigint")
    assert similar._by_size(shared, similar.PERCENT).count() == 0
    found = similar.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 300 for i in range(305)}


def test_many_near_copies_form_one_group(spark):
    words = prose(5, 120).split()
    rows = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1:]])) for i in range(120)]
    found = similar.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_links_of_every_key_are_counted(spark, monkeypatch):
    # the filter of wanted keys has a first place; look for a text that falls there
    monkeypatch.setattr(similar, "_FILTER_BITS", 15)
    base, keys = prose(6, 60), {}
    for start in range(0, 400_000, 1000):
        texts = pa.array([f"{base} {i}" for i in range(start, start + 1000)])
        for first, piece in pieces(texts):
            keys.update((similar._key(own), start + first + i) for i, own in enumerate(similar.shingle_sets(piece)))
        if found := [i for key, i in keys.items() if key % (1 << 15) == 0]:
            break
    rows = [(1, f"{base} {found[0]}"), (2, f"{base} other"), (3, prose(7, 60))]
    linked = similar.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in linked} == {1: 1, 2: 1, 3: 3}


def test_benchmark_passages_are_found(spark, docs, texts):
    items = [(1, prose(2, 60)), (2, prose(98, 40)), (3, None), (4, "too short"), (5, prose(99, 50)), (6, "")]
    edited = prose(99, 50).split()
    edited[25] = "changed"
    more = spark.createDataFrame([(100, f"{prose(7)} {' '.join(edited)}\n{prose(8)}"), (101, prose(98, 40))], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").unionByName(more)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.find_passages(both, benchmark).collect()}
    shared = {i for i, t in enumerate(texts) if prose(2, 60) in (t or "")}
    assert set(found) == {(i, 1) for i in shared} | {(100, 5), (101, 2)}
    assert found[101, 2].similarity == 1 and found[101, 2].first_word == 0 and found[100, 5].first_word == 80
    clean = contamination.drop_contaminated(both, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - shared
    assert contamination.find_passages(both, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("group_items", [1, 100])
def test_edited_passages_of_repeated_items_are_found(spark, monkeypatch, group_items):
    # made-up items: one held three times, and some that share most of their text
    monkeypatch.setattr(contamination, "GROUP_ITEMS", group_items)
    repeated, opening = prose(70, 50), prose(71, 30)
    items = [(i, repeated) for i in range(3)] + [(i, f"{opening} {prose(70 + i, 20)}") for i in range(3, 8)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = []
    for doc, (text, place) in enumerate([(repeated, 25), (items[3][1], 40)]):
        words = text.split()
        words[place] = "changed"
        rows.append((doc, f"{prose(80)} {' '.join(words)} {prose(81)}"))
    rows.append((2, f"{prose(80)} {opening} {prose(81)}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.find_passages(docs, benchmark).collect()}
    assert found == {key: pytest.approx(41 / 51) for key in [(0, 0), (0, 1), (0, 2), (1, 3)]}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()] == [2]


def test_quotas_go_to_the_highest_quotients(spark):
    draw = random.Random(4)
    for seats in (0, 1, 7, 100):
        weights = [draw.choice([0, 1, 5, 40, 333]) + draw.random() for _ in range(9)]
        quotas = [0] * len(weights)
        for _ in range(seats):
            best = max(range(len(weights)), key=lambda i: weights[i] / (2 * quotas[i] + 1))
            quotas[best] += 1
        parties = spark.createDataFrame(list(enumerate(weights)), "party int, weight double")
        found = mixing.apportion(parties, [], "party", "weight", F.lit(seats)).orderBy("party").collect()
        assert [r.quota for r in found] == quotas


def test_mix_comes_near_the_targets(docs, texts):
    rows = mixing.mix(docs, shard_words=1000).collect()
    assert rows and {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for size, target in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) <= 100
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5), shard_words=1000).collect())
    assert mixing.take_mix(docs).columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "kept", "taken"]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_of_one_id_reach_the_target(spark, doc_id):
    rows = [(doc_id, prose(i, 100), "a") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(table).collect()
    assert found[0].target == 15_000 and sum(r.taken for r in found) == 15_000
    if doc_id:
        assert sum(r.taken for r in mixing.take_mix(table).collect()) == 15_000


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (2, prose(1), "a"), (None, prose(2), "b"), (3, prose(3), None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = sorted((r.doc_id, r.taken) for r in mixing.take_mix(table, block_words=1).collect())
    assert [i for i, _ in taken].count(1) in (0, 2) and all(i in (1, 2, 3) for i, _ in taken)
    assert sorted(str(r.doc_id) for r in similar.drop_near_copies(table).collect()) == ["1", "1", "3", "None"]


def test_chat_round_trip(spark):
    # made-up turns, some of which look like markup
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</turn>\n<user>\n\\l \\\\b"), (1, 2, "user", None), (2, 0, "assistant", ""),
            (3, 0, None, "<"), (4, 0, "system", "s"), (4, 1, "assistant", "é\n"), (4, 1, "assistant", "é\n"), (4, None, "user>", "first")]
    examples = chat.format_replies(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert examples.where("loss_length > 0").count() == 3
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.replies) for r in chat.read_back(examples).collect()}
    for conv in range(1, 5):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        assert found[conv] == ([(r[2] or "", r[3] or "") for r in own], [r[3] for r in own if r[2] == "assistant" and r[3]])


def test_licenses(spark):
    # made-up documents around real license sentences
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    rows = [(1, f"Word.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, f"{grant.replace(' ', chr(10), 5)}:\n\n{notice.upper()}. End"),
            (3, f"{notice}. {grant}."), (4, None), (5, "A license to sing."), (6, "")]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: []}


def test_published_license_notices(spark):
    # the usual notices, with made-up names
    gpl = ("Foo\nCopyright (C) 2020 A. Person\n\nThis program is free software; you can redistribute it and/or\nmodify it under the terms of "
           "the GNU General Public License\nas published by the Free Software Foundation; either version {}\nof the License, or (at your option) any later version.\n")
    bsd = ("Copyright (c) 2020, Foo Inc.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
           "are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
           "   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of "
           "conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n")
    advertising = ("3. All advertising materials mentioning features or use of this software must\n   display the following acknowledgement:\n"
                   "   This product includes software developed by Foo.\n\n")
    names = ("3. Neither the name of Foo Inc. nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\".\n"
    mit = ("MIT License\n\nCopyright (c) 2020 A Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
           "associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, "
           "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n")
    apache = ("   Licensed under the Apache License, Version 2.0 (the \"License\");\n   you may not use this file except in compliance with the License.\n")
    cases = [
        (gpl.format(2), ["GPL-2.0"]), (gpl.format(3), ["GPL-3.0"]), (gpl.format(3).replace("Foundation;", "Foundation,"), ["GPL-3.0"]),
        (bsd + end, ["BSD-2-Clause"]), (bsd + names + end, ["BSD-3-Clause"]), (bsd + advertising + names + end, ["BSD-4-Clause"]),
        (bsd + end + bsd + names + end, ["BSD-2-Clause", "BSD-3-Clause"]), (mit, ["MIT"]), (apache, ["Apache-2.0"]),
        (bsd * 1500 + names, ["BSD-2-Clause", "BSD-3-Clause"]),
        ("This project is licensed under the MIT License.", ["MIT"]), ("Some words\nReleased under the MIT License\nmore words", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("This work is licensed under CC BY 4.0", ["CC-BY-4.0"]), ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]), ("Foo is released under GPLv2.", ["GPL-2.0"]),
        ("This project is not licensed under the MIT License.", []), ("Ask whether it is licensed under the MIT License.", []),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    assert {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()} == {i: held for i, (_, held) in enumerate(cases)}


def test_url_rules_and_model(spark):
    # made-up addresses
    good = [f"https://{prose(i, 1).lower()}.org/articles/{i}" for i in range(150)]
    bad = [f"http://win-{i}.net/cheap-pills?id={i}" for i in range(150)]
    new = ["http://x.io/cheap-pills?id=7", "http://y.io/articles/77", None, "", "no address", "ftp://ORG", "http://a.org?x=/"]
    rows = list(enumerate([*good, *bad, *new]))
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id int, url string"), {"org/": "allow", "net/": "block"})
    found = {r.page_id: r for r in found.collect()}
    assert len(found) == len(rows) and all(found[i].verdict == ("allow" if i < 150 else "block") for i in range(300))
    assert [found[300].verdict, found[301].verdict] == ["block", "allow"]
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(302, 307)] == [("", "", None)] * 3 + [("org", "", None), ("a.org", "", None)]


def test_classifiers_take_odd_and_empty_tables(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2, None if i == 3 else i % 2) for i in range(len(texts))], "doc_id bigint, quality int, toxic int")
    for table, given in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        for scored in (quality.score_quality(table, quality.fit_quality(table, given)),
                       toxicity.score_toxicity(table, toxicity.fit_toxicity(table, given))):
            rows = scored.collect()
            assert len(rows) == table.count() and all(0 <= r.score <= 1 for r in rows)
        found = language.identify_language(table, language.fit_languages(table)).collect()
        assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id] or ""))) for r in found)
    assert similar.link_documents(docs.limit(0)).count() == mixing.mix(docs.limit(0)).count() == 0


def test_toxicity_learns_words_and_their_forms(spark):
    # made-up insults in made-up prose
    rows = [(i, f"{prose(i, 30)} {'grobian' + prose(i, 1) if i % 4 == 0 else prose(i + 500, 1)} {prose(i + 900, 30)}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = table.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels, F.col("doc_id") < 300)).where("doc_id >= 300").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in scores)


def test_many_insults_are_learned(spark):
    # made-up insults, each in a few of many made-up texts
    insults = [f"{prose(2000 + i, 1).lower()}{i}grob" for i in range(150)]
    rows = [(i, f"{prose(i, 25)} {insults[i // 5 % 150] if i % 5 == 0 else 'calm'} {prose(i + 9000, 25)}") for i in range(7500)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    labels = table.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels, F.col("doc_id") < 6000)).where("doc_id >= 6000").collect()
    found = {r.doc_id for r in scores if r.score >= toxicity.THRESHOLD}
    assert len(found) >= 0.9 * 300 and all(i % 5 == 0 for i in found)


@pytest.mark.parametrize("held", [[None], [""], [None, "", None], []])
def test_tables_without_words(spark, held):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(held)], "doc_id bigint, text string").coalesce(1)
    labels = spark.createDataFrame([(0, 1, 1), (1, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert [(r.n_words, r.kept) for r in repetition.repetition_report(table).collect()] == [(0, False)] * len(held)
    assert repetition.drop_repetitive(table).count() == 0
    for scored in (quality.score_quality(table, quality.fit_quality(table, labels)), toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels))):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(held)
    assert licenses.scan_licenses(table).where("size(licenses) > 0").count() == 0
