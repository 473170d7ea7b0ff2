"""The Merkle manifest against a tree that is built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest, queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The last node, and for each leaf what stands left and right of it and its ancestors."""
    steps, below = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[at:at + 2] for at in range(0, len(nodes), 2)]
        for number, run in enumerate(runs):
            for k in range(len(run)):
                for leaf in below[2 * number + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, below = [digest("".join(run)) for run in runs], [sum(below[at:at + 2], []) for at in range(0, len(below), 2)]
    return nodes[0], steps


def brute(rows):
    groups = {}
    for group, *row in rows:
        groups.setdefault(group, []).append(tuple(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    ordered = {name: sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])) for name in names}
    trees = {name: tree([leaf for _, leaf, _ in ordered[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names]) if names else (None, [])
    for name, upper in zip(names, above):
        for (i, leaf, changed), steps in zip(ordered[name], trees[name][1]):
            for left, right in steps + upper:
                changed = digest(left + changed + right)
            yield i, leaf, trees[name][0], root, steps + upper, changed


@pytest.mark.parametrize(("block_levels", "n"), [(2, 0), (2, 1), (2, 60), (1, 21), (10, 100)])
def test_manifest_as_one_tree(spark, block_levels, n):
    rng = random.Random(n)
    rows = [(rng.choice([None, "", "a", "é", "b", "a", "a"]), i, digest(str(i)), digest(str(i)) if i % 7 else "other") for i in range(n)]
    rows += [row for row in rows if row[1] == 3] + [("a", None, "leaf", "leaf")] * (n > 1)  # a repeated row and one without an id
    made = manifest.manifest(spark.createDataFrame(rows, "part string, id long, leaf string, changed string"), block_levels=block_levels)
    got = [(r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps], r.version_root) for r in made.collect()]
    assert sorted(got, key=repr) == sorted(brute(rows), key=repr)


def test_a_version_copies_only_the_ancestors():
    block = manifest.Block([digest(str(i)) for i in range(7)], 3)
    before = [list(level) for level in block.levels]
    copied = block.version(5, "other")
    changed = [str(i) for i in range(7)]
    whole = manifest.Block([*map(digest, changed[:5]), "other", digest("6")], 3)
    assert block.levels == before and len(copied) == 4
    for level, (own, new) in enumerate(zip(before, whole.levels)):
        place = 5 >> level
        assert own[:place] + [copied[level]] + own[place + 1:] == new


def test_audit_finds_changed_documents(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string"
    rows = [(i, "s" if i % 3 else None, ["en", None, "zażółć"][i % 3], i if i % 5 else None, "é" * i or None, "x") for i in range(30)]
    docs = spark.createDataFrame(rows, schema)
    audit = queries.audit_manifest(docs, {"n_chars": F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    got = {r.doc_id: r for r in audit.collect()}
    encoded = lambda *values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    leaves = [(r[2], r[0], encoded(r[0], r[1], r[2], r[3], r[4]), encoded(r[0], r[1], r[2], r[3] and r[3] + (r[0] % 4 == 0), r[4])) for r in rows]
    for i, leaf, subroot, root, steps, version in brute(leaves):
        proof = digest("".join(left + right for left, right in steps))
        assert tuple(got[i]) == (i, leaf, subroot, root, proof, version, version == root)
    assert {i for i, r in got.items() if not r.verified} == {i for i in range(30) if i % 4 == 0 and i % 5}
