"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from millwright.llm import byte_bpe, contamination, licenses, line_templates, ngram_join, personal_data, repeated_passages, sharding, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, label string"  # the last two clash with names that operators use


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    texts += [f"{prose(20)} {passage}\n{prose(9)}" for _ in range(5)] + [f"{passage} {passage}"]
    near = prose(200).split()
    for i in range(6):
        copy = list(near)
        copy[i * 30] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0]] * 4 + [None, None, "", " \t\n", "?!", "Ü", "one two", prose(20_000)]
    numbered = [(i, text, "r", "l") for i, text in enumerate(texts)]
    return [*numbered, numbered[3], numbered[3], (None, texts[5], "r", "l"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_overlap(spark, docs, rows, none):
    items = [(1, " ".join(rows[31][1].split()[22:50])), (2, "one two"), (3, None), (4, "?"), (5, rows[2][1])]
    windows = {}
    for item, text in items:
        found = words(text)
        length = min(13, len(found))
        for i in range(len(found) - length + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + length]), set()).add(str(item))
    expected = Counter()
    for doc_id, text, *_ in rows:
        found, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        expected[doc_id, len(found), len(hit), tuple(sorted(names))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.benchmark_overlap(docs, table)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == expected
    assert contamination.drop_contaminated(docs, table).columns == docs.columns
    assert contamination.benchmark_overlap(none, table).count() == 0
    assert contamination.benchmark_overlap(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages(docs, rows, none):
    split = [(text or "").split() for _, text, *_ in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, *_), w in zip(rows, split, strict=True):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert Counter(map(tuple, repeated_passages.without_repeats(docs).collect())) == expected
    assert repeated_passages.without_repeats(none).count() == 0


def test_ngram_join(docs, rows, none, monkeypatch):
    sets = []
    for _, text, *_ in rows:
        found = words(text)
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else {text or ""})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    got = ngram_join.similar_documents(docs).collect()
    classes = lambda pairs: Counter(tuple(sorted(str(i) for i, c in pairs if c == name)) for name in {c for _, c in pairs})
    assert classes([(r.doc_id, r.component) for r in got]) == classes([(row[0], g) for row, g in zip(rows, group, strict=True)])
    # Texts with the same words count once.
    distinct = {tuple(words(text)) or text: grams for (_, text, *_), grams in zip(rows, sets, strict=True)}
    links = lambda own, a: sum(len(a & b) >= 0.8 * len(a | b) for other, b in distinct.items() if other != own and words(text))
    expected = Counter()
    for (doc_id, text, *_), grams in zip(rows, sets, strict=True):
        expected[doc_id, links(tuple(words(text)) or text, grams)] += 1
    assert max(n for _, n in expected) == 5
    assert Counter((r.doc_id, r.n_links) for r in got) == expected
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)
    assert Counter((r.doc_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()) == expected
    kept = ngram_join.one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert ngram_join.one_per_class(none).count() == 0


def test_byte_bpe_agrees_with_the_public_encoder(docs, rows):
    ranks = byte_bpe.read_rank_file()
    encoder = byte_bpe.Encoder(ranks, byte_bpe.SPLIT_PATTERN)
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.merges.ranks, special_tokens={})
    texts = ["", "a" * 5001, "ab" * 900, " " * 70, "=" * 3000, "<|endoftext|>", "日本語" * 400, *(text or "" for _, text, *_ in rows)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [public.encode_ordinary(text) for text in texts]
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert Counter(bytes(r.decoded).decode() for r in decoded) == Counter(text or "" for _, text, *_ in rows)


def test_personal_data_finds_what_the_patterns_find():
    # Made up for the test: none of these belong to anyone.
    text = "mail a.b@x.org, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +49 (30) 1234567, iban GB82 WEST 1234 5698 7654 32"
    found = [(kind, text[start:end]) for kind, start, end, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@x.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert list(personal_data.emails("a@b.c_d@e.f")) == [(0, 5), (5, 11)]
    assert personal_data.find_spans("1" * 200_000) == []


def test_bank_accounts_end_before_the_words_behind_them():
    # Example accounts from public documentation.
    first, second = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{first} BIC: X", f"{first} 100 EUR", f"{second} BIC", f"AB12 {first}", f"{first} {second} {first}"):
        found = [text[start:end] for kind, start, end, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [account for account in text.replace(first, f"|{first}|").replace(second, f"|{second}|").split("|") if account in (first, second)]


def test_shards_are_even_and_gapless(docs, rows, none):
    got = sharding.assign_shards(docs, 5)
    assert got.columns == [*docs.columns, "shard", "slot"]
    sizes = got.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert sum(r.n for r in sizes) == len(rows) and max(r.n for r in sizes) - min(r.n for r in sizes) <= 1
    assert all(r.n == r.slots == r.last + 1 for r in sizes)
    assert sharding.assign_shards(none).count() == 0


def test_a_new_shard_moves_few_documents():
    counts = {cell: 3 for cell in range(0, 1 << 16, 7)}
    place = lambda shards: {(cell, i): shard for cell, lo, hi, shard, _ in sharding.walk_ring(counts, shards, slack=0.25) for i in range(lo, hi)}
    before, after = place(8), place(9)
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)


def test_recurring_lines(spark, none):
    rng = random.Random(2)
    lines = [f"Posted on day {i} by user{i}\nown {rng.random()} text {'x' * i}\nall rights reserved" for i in range(12)]
    docs = spark.createDataFrame([(i, text, "r", "l") for i, text in enumerate([*lines, None, "", "alone"])], SCHEMA)
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(got[i].text == lines[i].split("\n")[1] and got[i].n_dropped == 2 for i in range(12))
    assert (got[12].text, got[13].text, got[14].text) == (None, "", "alone")
    first = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs, keep_first=True).collect()}
    assert first[0] == lines[0] and first[1] == lines[1].split("\n")[1]
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_lines_with_variable_words_recur(spark):
    # Made-up log lines: the second and third kind have equal length and first words, the last is prose that only begins alike.
    name = lambda i: "abcdefghijkl"[i] * 3
    kinds = [
        lambda i: f"Last login from {'Berlin' if i < 7 else name(i)} by {name(i)}",
        lambda i: f"Job was started on {name(i)} by cron",
        lambda i: f"Job was started in {name(i)} for {name(i)}",
        lambda i: f"There was a {name(i)} and{name(i)} so{name(i)} it{name(i)}",
    ]
    docs = spark.createDataFrame([(i, "\n".join(kind(i) for kind in kinds), "r", "l") for i in range(12)], SCHEMA)
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()} == {i: kinds[3](i) for i in range(12)}
    kept = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(docs, keep_first=True).collect()}
    assert kept == {i: 3 if i else 0 for i in range(12)}


@pytest.mark.parametrize("texts", [12, 10_000])
def test_sentences_that_begin_alike_stay(spark, texts):
    # Everyday sentences, made up for the test: each opening is in every text, with other words behind it.
    name = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:05}")
    openings = ["I do not want {}", "She said that the {} was {}", "We walked to the {} in the morning", "He went to {} with his friend", "My brother bought a {} yesterday"]
    openings += ["The weather in {} was very nice", "Ich habe gestern in {} gearbeitet", "Nous avons vu {} hier soir", "Do you know where {} is", "There is a {} behind the house"]
    docs = spark.createDataFrame([(i, "\n".join(o.format(name(i), name(i + 7)) for o in openings)) for i in range(texts)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(docs).where("n_dropped > 0").count() == 0


def test_rows_of_numbers_stay(spark):
    docs = spark.createDataFrame([(i, f"{i} {i * i}\n{i}.5") for i in range(20)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(docs).where("n_dropped > 0").count() == 0


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/COPYING", "Licensed under the Apache License, Version 2.0"),
        (3, "a/x.py", "code"),
        (4, "a/b/c/y.py", None),
        (5, "a/b/z.py", "# This work is licensed under the GNU General Public License, version 3."),
        (6, "other/w.py", "no license text here, sorry"),
        (7, None, ""),
    ]
    got = {r.doc_id: (r.license, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("MIT", "a"), 4: ("Apache-2.0", "a/b"), 5: ("GPL-3.0", None), 6: (None, None), 7: (None, None)}


def test_wrapped_headers_titles_and_identifiers_are_notices(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    texts = {
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "GPL-3.0": gpl.format(3),
        "GPL-2.0": gpl.format(2),
        "AGPL-3.0": "        GNU AFFERO GENERAL PUBLIC LICENSE\n           Version 3, 19 November 2007\n",
        "MIT": "// SPDX-License-Identifier: MIT\ncode",
        "ISC": "// SPDX-License-Identifier: ISC",
    }
    files = [(i, f"{i}.c", text) for i, text in enumerate(texts.values())]
    got = {r.doc_id: r.license for r in licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == dict(enumerate(texts))


def test_scattered_words_are_no_notice(spark, none):
    texts = [
        "She studied at MIT before getting her pilot license.",
        "The Apache helicopter pilot lost his license in version 2 of the story.",
        "Anyone with a license may visit the MIT campus.\nThe gates open at 2.0 hours.",
        "You need permission to enter; guided tours are free of charge to any person.",
        "His driver's licence is under the seat.",
        "The public library needs no license.\nGeneral opening hours: 3 to 8. GNU animals live in Africa.",
        "Mozilla hired a public speaker; her license to teach had expired.",
        "Redistribution of land was the source of the conflict.",
        "BSD users met. One showed a fishing license under the table.",
        "The license fee is 4.0 euros by card.",
        "",
        None,
    ]
    schema = "doc_id long, path string, text string"
    files = [(i, f"{i}.txt", text) for i, text in enumerate(texts)] + [(20, "a.c", "/* Licensed under the\n * MIT\n * License */"), (21, "b.c", "Some words first. Released under the MIT licence. More words.")]
    files += [files[0], files[-1]]
    got = {r.doc_id: r.license for r in licenses.file_licenses(spark.createDataFrame(files, schema)).collect()}
    assert got == {i: None for i in range(12)} | {20: "MIT", 21: "MIT"}
    assert licenses.file_licenses(spark.createDataFrame([], schema)).count() == 0


def test_toxicity_grammar_reads_clauses():
    weigh = lambda *symbols: toxicity.clause_weight(list(symbols), [4.0 if s in (toxicity.INSULT, toxicity.THREAT) else 0.0 for s in symbols])
    plain = weigh(toxicity.INSULT)
    assert weigh(toxicity.NEGATION, toxicity.OTHER, toxicity.INSULT) < plain < weigh(toxicity.TARGET, toxicity.INSULT)
    assert weigh(toxicity.REPORT, toxicity.INSULT) < plain
    assert weigh(toxicity.THREAT) < weigh(toxicity.TARGET, toxicity.THREAT)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.toxicity_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic IS NOT NULL").toPandas()
    rank, toxic = scored.score.rank(), scored.toxic == 1
    auc = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.93


def test_toxicity_learns_from_one_text_of_each_id(spark, monkeypatch):
    learned, fit = [], toxicity._fit_logistic
    monkeypatch.setattr(toxicity, "_fit_logistic", lambda x, y: learned.append(len(x)) or fit(x, y))
    docs = spark.createDataFrame([(i % 100, f"text {i}", "r", "l") for i in range(300)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(100)], "doc_id long, quality int, toxic int")
    toxicity.fit_toxicity(docs, labels, most=50)
    assert learned == [50]


def test_toxicity_without_labels(docs, none, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.drop_toxic(none, labels).count() == 0
