"""Shared passages against comparing all runs of words. All texts are made up."""

import random
import re

import pytest

from ledgerflow.llm import asked, decontamination, queries

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for i, item in items:
        item = words(item)
        for start in range(max(1, len(item) - window + 1)) if item else ():
            run = item[start:start + window]
            for at in range(len(own) - len(run) + 1):
                if own[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(i)
    return len(own), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(["a", "B", "c", "D", "é9", "f."], k=n))
    items = [(i, text(rng.choice([0, 1, 3, 10, 12, 25]))) for i in range(12)]
    items += [(50, None), (51, "zz top"), (52, "a " * 11 + "b"), (51, "zz top"), (53, "a " * 12)]
    docs = [(i, f"{text(rng.randint(0, 60))} {rng.choice(items)[1] or ''} {text(rng.randint(0, 30))}") for i in range(150)]
    docs += [(900, None), (901, ""), (902, "a " * 3000), (None, items[5][1]), (903, "!!"), (3, docs[3][1])]
    doc_rows = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, items string, other int").repartition(3)
    return docs, items, doc_rows, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("chars", [asked.BLOCK_CHARS, 80])
def test_hits_as_by_comparing_all_runs(tables, monkeypatch, chars):
    docs, items, doc_rows, item_rows = tables
    monkeypatch.setattr(decontamination, "asked_blocks", lambda *args: asked.asked_blocks(*args, chars=chars))
    rows = decontamination.find_contamination(doc_rows, item_rows).collect()
    got = [(r.doc_id, r.text, r.n_words, [at for span in r.hits for at in range(span.start, span.end)], sorted(r["items"])) for r in rows]
    assert sorted(got, key=repr) == sorted(((*doc, *brute(doc[1], items, 10)) for doc in docs), key=repr)


def test_clean_documents_stay_as_they_are(tables):
    docs, items, doc_rows, item_rows = tables
    left = decontamination.decontaminate(doc_rows, item_rows)
    assert left.columns == doc_rows.columns
    clean = [(*doc, "x", 1) for doc in docs if not brute(doc[1], items, 10)[1]]
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(clean, key=repr)


def test_longest_matches_as_by_comparing_all_places(tables):
    docs, items, doc_rows, item_rows = tables
    got = {r.item_id: r for r in decontamination.longest_matches(doc_rows, item_rows).collect()}
    for i, item in items:
        item, best = words(item), (0,)
        for doc_id, text in docs:
            own = words(text) if doc_id is not None and doc_id != 902 else []
            for a in range(len(item)):
                for b in range(len(own)):
                    n = 0
                    while a + n < len(item) and b + n < len(own) and item[a + n] == own[b + n]:
                        n += 1
                    best = min(best, (-n, doc_id)) if n else best
        if i in (52, 53):  # may also be held best by the long document, which is left out here
            assert got[i].n_words >= -best[0]
        else:
            assert best == ((-got[i].n_words, got[i].doc_id) if i in got else (0,))


def test_suffix_array_sorts_as_sorting_slices_does():
    import numpy as np

    rng = np.random.default_rng(1)
    for n, most in ((0, 2), (1, 2), (300, 3), (300, 2**31)):
        numbers = rng.integers(1, most, n)
        order = decontamination.suffix_array(numbers, 300).tolist()
        assert order == sorted(range(n), key=lambda at: numbers[at:].tolist())


def test_empty_tables(tables):
    docs, _, doc_rows, item_rows = tables
    assert decontamination.find_contamination(doc_rows.limit(0), item_rows).count() == 0
    assert decontamination.find_contamination(doc_rows, item_rows.limit(0)).filter("size(hits) = 0").count() == len(docs)


def test_query_counts_hit_words(spark, tables, tmp_path):
    import hashlib

    docs, items, doc_rows, item_rows = tables
    doc_rows.write.parquet(f"{tmp_path}/documents.parquet")
    item_rows.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(r) for r in queries.find_benchmark_passages(spark, str(tmp_path)).collect()]
    want = []
    for doc_id, text in docs:
        n_words, hit, found = brute(text, items, 10)
        listed = ",".join(sorted(map(str, found)))
        want.append((doc_id, n_words, len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
