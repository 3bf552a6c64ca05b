"""The manifest against a tree built by hand, over groups of many sizes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from millwright.llm.merkle import folded, manifest, siblings_digest

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """The top digest, and for each node the siblings on each level."""
    proofs, own, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, at in enumerate(own):
            run = at - at % 3
            proofs[i] += [level[j] for j in range(run, min(run + 3, len(level))) if j != at]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        own = [at // 3 for at in own]
    return level[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    tops = {name: tree([leaf(r) for r in members]) for name, members in groups.items()}
    root, above = tree([top for top, _ in tops.values()])
    out = []
    for (name, members), upper in zip(groups.items(), above):
        top, proofs = tops[name]
        out += [(r[0], leaf(r), top, root, sha("".join(proof + upper))) for r, proof in zip(members, proofs)]
    return sorted(out, key=str)


def report(spark, rows, levels):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, digest string, n int").repartition(3)
    proofs = manifest(docs, "source", "doc_id", FIELDS, [docs["doc_id"]], levels)
    return proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")), folded(F.col("leaf"), F.col("path")).alias("folded"))


def test_manifest_equals_a_tree_built_by_hand(spark):
    sizes = {None: 2, "": 1, "a": 3, "B": 4, "é": 10, "hot": 95}
    rows = [(100 * g + i, name, f"text {i}\n", "x", 1) for g, (name, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [rows[7], rows[7], (None, "hot", None, None, None), (None, None, "", None, None)]
    for levels in (1, 2, 6):
        found = [tuple(r) for r in report(spark, rows, levels).collect()]
        assert sorted((r[:5] for r in found), key=str) == expected(rows)
        assert all(r[5] == r[3] for r in found)


def test_single_row_and_empty_table(spark):
    only = report(spark, [(1, "s", "t", None, None)], 2).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded"]
    assert report(spark, [], 2).count() == 0


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"{i}") for i in range(20)], "doc_id long, source string, text string")
    proofs = manifest(docs, "source", "doc_id", FIELDS, [docs["doc_id"]])
    other = folded(F.when(F.col("doc_id") == 4, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("path"))
    assert [r[0] for r in proofs.where(other != F.col("root")).select("doc_id").collect()] == [4]
