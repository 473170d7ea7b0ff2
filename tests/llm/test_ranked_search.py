"""Ranked search against scoring every document for every query. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import asked, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(docs, queries, limit):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_texts = sum(1 for _, held in counts if held)
    n_terms = sum(sum(held.values()) for _, held in counts)
    holding = Counter(term for _, held in counts for term in held)
    asked_for = {}
    for i, text in queries:
        asked_for.setdefault(i, set()).update(terms(text))
    rows = set()
    for i, wanted in asked_for.items():
        scores = []
        for doc_id, held in counts:
            length = 10 + 90 * sum(held.values()) * n_texts // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * length))
                for t in wanted if held[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(i, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)}
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefé1", k=rng.randint(1, 3))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.choice([0, 3, 20, 200]))) for i in range(600)]
    # Ties, a repeated id, rows without text or id, and one very long text.
    docs += [(800 + i, "x y Z") for i in range(40)] + [(5, "x y z"), (900, None), (None, "x y"), (901, text(9000))]
    queries = [(i, text(rng.randint(0, 30))) for i in range(25)] + [(40, "X, y"), (41, None), (42, "nowhere"), (40, "zz z"), (43, "x x x")]
    as_frame = lambda rows, key: spark.createDataFrame([(*row, "x") for row in rows], f"{key} long, text string, rank string")
    return docs, queries, as_frame(docs, "doc_id").repartition(3), as_frame(queries, "item_id")


@pytest.mark.parametrize("limit", [1, 10])
def test_search_ranks_as_scoring_everything_does(tables, limit):
    docs, queries, doc_rows, query_rows = tables
    got = [tuple(r) for r in ranked_search.search(doc_rows, query_rows, limit).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs, queries, limit)


def test_queries_in_several_blocks_give_the_same(tables, monkeypatch):
    docs, queries, doc_rows, query_rows = tables
    monkeypatch.setattr(ranked_search, "asked_blocks", lambda *args: asked.asked_blocks(*args, chars=400))
    assert {tuple(r) for r in ranked_search.search(doc_rows, query_rows).collect()} == brute(docs, queries, 10)


def test_bounds_are_never_below_the_scores():
    import pyarrow as pa

    from ledgerflow.llm.words import IN_TERM, words_of

    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=n)) for n in (0, 1, 50, 400)]
    words = words_of(pa.array(texts), lower=True, in_word=IN_TERM)
    known = words_of(pa.array(["a b c d e f g h q z"]), in_word=IN_TERM)
    bounds = ranked_search.Sketches(words).at_most(slice(0, 4), known.hashes)
    exact = [[text.split().count(term) for term in "abcdefghqz"] for text in texts]
    assert (bounds >= exact).all() and bounds[0].sum() == 0


def test_empty_tables_give_no_rows(tables):
    _, _, doc_rows, query_rows = tables
    assert ranked_search.search(doc_rows.limit(0), query_rows).count() == 0
    assert ranked_search.search(doc_rows, query_rows.limit(0)).count() == 0
