"""SimHash groups against fingerprints and links found by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from millwright.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = [fingerprint(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((row[0] for row, own in zip(rows, group) if own == g and row[0] is not None), default=None) for g in set(group)}
    return sorted(((row[0], f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, group)), key=str)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "TREE_PRINTS", 8)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdE é,") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [" ".join(prose(rng.randint(1, 60))) for _ in range(40)]
    for _ in range(2):  # families of near copies, larger than a tree
        near = prose(600)
        for i in range(30):
            copy = list(near)
            copy[rng.randrange(600)] = f"other{i}"
            texts.append("\n".join(copy))
    texts += [texts[0], None, "", " \t", "One two", "one  TWO", "word " * 3000]
    rows = [(i * 3 % 113, text, "f", None) for i, text in enumerate(texts)] + [(None, texts[50], None, None), (None, "alone " * 9, "", "")]
    rows += [rows[4], rows[4]]
    found = fingerprints.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)
    assert len({r["component_id"] for r in found}) < len(rows) - 60
    assert fingerprints.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_pair_in_the_radius_meets_in_a_shard():
    rng = np.random.default_rng(2)
    for prints in (10, 10**5, 10**8, 10**11):
        masks = fingerprints.dealing(prints)
        for _ in range(300):
            change = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
            assert any(mask & change == 0 for mask in masks)


def test_tree_search_equals_a_scan():
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (8, 60)).astype(np.uint64)
    prints = np.unique(np.concatenate([centre, *(centre ^ np.bitwise_xor.reduce(flips[:i], axis=0) for i in range(1, 8))]))
    tree = fingerprints.HammingTree(prints[::2])
    found = {(prints[q], tree.nodes[n]) for queries, nodes in tree.within(prints, 4) for q, n in zip(queries, nodes)}
    assert found == {(a, b) for a in prints for b in prints[::2] if int(a ^ b).bit_count() <= 4}
