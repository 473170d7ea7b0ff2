"""Ranked lexical search of many queries at once, by hashed max-sketches.

A query's score for a document sums, over the query's terms, the term's weight
times an impact that rises with the term's occurrences and falls with the
document's length. All documents are scored as follows, a block at a time.

1. Each document's terms are hashed to the places of a small sketch, and each
   place keeps the greatest number of occurrences, hence the greatest impact,
   of the terms that meet there.
2. The places of a query's terms give an upper bound of its score.
3. Documents are scored exactly in descending order of their bounds, until no
   bound that is left reaches the score of the query's last place so far.

Each task keeps the best documents of every query, and these few rows are
ranked together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.asked import AskedTexts, asked_blocks
from ledgerflow.llm.words import IN_TERM, Words, text_blocks, words_of

# Places of a sketch for each distinct term of the document.
ROOM = 4
# Documents whose bounds are held at once.
ROWS = 256

_TERM_MASK = np.uint64((1 << 52) - 1)
_NO_ID = np.iinfo(np.int64).max


def impact(occurrences: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's share of the score before its weight, given the document's relative length in percent."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length)


def weight(n_texts: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding + 1)))


class Queries:
    """The distinct terms of each query, by their place in one sorted vocabulary."""

    def __init__(self, asked: AskedTexts):
        self.vocabulary, terms = np.unique(asked.hashes, return_inverse=True)
        ids = asked.ids.dictionary_encode(null_encoding="encode")
        self.ids = ids.dictionary  # rows that share an id are one query
        owner = np.repeat(ids.indices.to_numpy(), asked.sizes())
        pairs = np.unique(owner * (len(self.vocabulary) + 1) + terms)
        owner, self.terms = np.divmod(pairs, len(self.vocabulary) + 1)
        self.starts = np.searchsorted(owner, np.arange(len(self.ids)))
        self.sizes = np.bincount(owner, minlength=len(self.ids))


class Best:
    """The highest scores of each query so far and their documents; the smaller id wins a tie."""

    def __init__(self, n_queries: int, limit: int):
        self.scores = np.zeros((n_queries, limit), dtype=np.int64)
        self.ids = np.full((n_queries, limit), _NO_ID, dtype=np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        n_queries, limit = self.scores.shape
        query = np.concatenate([np.repeat(np.arange(n_queries), limit), query])
        score = np.concatenate([self.scores.reshape(-1), score])
        doc_id = np.concatenate([self.ids.reshape(-1), doc_id])
        order = np.lexsort((doc_id, -score, query))
        first = np.searchsorted(query[order], np.arange(n_queries))
        kept = order[first[:, None] + np.arange(limit)]
        self.scores, self.ids = score[kept], doc_id[kept]


class Sketches:
    """For each text of a block, the greatest number of occurrences among the terms that share a place."""

    def __init__(self, words: Words):
        terms = (words.text_of.astype(np.uint64) << np.uint64(52)) | (words.hashes & _TERM_MASK)
        terms.sort()
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, np.int64)
        occurrences = np.diff(np.append(first, len(terms)))
        owner = (terms[first] >> np.uint64(52)).astype(np.int64)
        room = ROOM * np.maximum(np.bincount(owner, minlength=words.n_texts), 1)
        self.masks = (1 << np.ceil(np.log2(room)).astype(np.int64)) - 1
        self.offsets = np.cumsum(self.masks + 1) - self.masks - 1
        self.places = np.zeros(int((self.masks + 1).sum()), dtype=np.int64)
        rising = np.argsort(occurrences, kind="stable")  # the last value written to a place stays
        at = self.offsets[owner] + ((terms[first] & _TERM_MASK).astype(np.int64) & self.masks[owner])
        self.places[at[rising]] = occurrences[rising]

    def at_most(self, rows: slice, vocabulary: np.ndarray) -> np.ndarray:
        """Upper bounds of the occurrences of each term in each of the texts."""
        terms = (vocabulary & _TERM_MASK).astype(np.int64)
        return self.places[self.offsets[rows, None] + (terms & self.masks[rows, None])]


def _occurrences(words: Words, n_terms: int, vocabulary: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each term of the vocabulary occurs in each of the given texts, which ascend."""
    first, after = np.searchsorted(words.text_of, rows), np.searchsorted(words.text_of, rows, side="right")
    own = np.repeat(np.arange(len(rows)), after - first)
    at = np.arange(len(own)) + np.repeat(first - (np.cumsum(after - first) - (after - first)), after - first)
    term = np.minimum(np.searchsorted(vocabulary, words.hashes[at]), n_terms - 1)
    held = vocabulary[term] == words.hashes[at]
    return np.bincount(own[held] * n_terms + term[held], minlength=len(rows) * n_terms).reshape(len(rows), n_terms)


def _score_block(words: Words, doc_ids: np.ndarray, queries: Queries, weights: np.ndarray, lengths: np.ndarray, best: Best) -> None:
    sketches = Sketches(words)
    weighted = weights[queries.terms]
    for start in range(0, words.n_texts, ROWS):
        rows = slice(start, min(start + ROWS, words.n_texts))
        highest = impact(sketches.at_most(rows, queries.vocabulary), lengths[rows, None])
        bounds = np.add.reduceat(highest[:, queries.terms] * weighted, queries.starts, axis=1)
        depth = best.scores.shape[1]
        while True:
            bounds[bounds < best.scores[:, -1]] = 0
            chosen = bounds > 0
            if not chosen.any():
                break
            if depth < len(bounds):
                chosen &= bounds >= np.partition(bounds, -depth, axis=0)[-depth]
            row, query = np.nonzero(chosen)
            bounds[row, query] = 0
            texts, row = np.unique(row, return_inverse=True)
            impacts = impact(_occurrences(words, len(weights), queries.vocabulary, start + texts), lengths[start + texts, None])
            sizes = queries.sizes[query]
            begins = np.cumsum(sizes) - sizes
            term = queries.terms[np.arange(sizes.sum()) + np.repeat(queries.starts[query] - begins, sizes)]
            scores = np.add.reduceat(impacts[np.repeat(row, sizes), term] * weights[term], begins)
            best.add(query, scores, doc_ids[start + texts[row]])
            depth *= 4


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.fill_null(batch.column("text").cast(pa.string()), "")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        texts = _texts(batch)
        for start, stop in text_blocks(texts):
            yield batch.slice(start, stop - start), words_of(texts.slice(start, stop - start), lower=True, in_word=IN_TERM)


def _counted(block: Broadcast):
    """For each asked term, the number of texts that hold it; in a last row, of texts with any term, and of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Queries(block.value).vocabulary
        texts, n_texts, n_terms = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for _, words in _blocks(batches):
            n_texts += int(np.count_nonzero(words.counts()))
            n_terms += len(words.hashes)
            if len(vocabulary):
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                held = vocabulary[term] == words.hashes
                pairs = np.unique(words.text_of[held] * len(vocabulary) + term[held])
                texts += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(len(vocabulary)), -1]), pa.array([*texts, n_texts]), pa.array([0] * len(vocabulary) + [n_terms])],
            names=["term", "n_texts", "n_terms"],
        )

    return run


def _ranked(block: Broadcast, weights: np.ndarray, n_texts: int, n_terms: int, limit: int):
    """Each query's best documents among those of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(block.value)
        best = Best(len(queries.ids), limit)
        for batch, words in _blocks(batches):
            lengths = 10 + 90 * words.counts() * n_texts // n_terms
            _score_block(words, batch.column("doc_id").to_numpy(), queries, weights, lengths, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(query)), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
            names=["item_id", "doc_id", "score"],
        )

    return run


def search(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``limit`` best documents of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. Ranks count from 1; of equal
    scores the smaller ``doc_id`` comes first. Only documents with a score above 0 are returned, so a query without
    terms, or with terms that no document has, gets no rows.

    A null text has no terms. Documents that share an id are scored one by one and may both appear; queries that share
    an id are one query with the terms of all. Documents without an id are left out of the ranking, not of the
    statistics. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = T.StructType([T.StructField("item_id", queries.schema["item_id"].dataType), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for asked in asked_blocks(queries, "item_id"):
        block = spark.sparkContext.broadcast(asked)
        counted = texts.mapInArrow(_counted(block), "term long, n_texts long, n_terms long")
        counts = {r.term: r for r in counted.groupBy("term").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_terms").alias("n_terms")).collect()}
        if len(counts) < 2 or not counts[-1].n_terms:
            continue
        weights = np.array([weight(counts[-1].n_texts, counts[term].n_texts) for term in range(len(counts) - 1)], dtype=np.int64)
        ranked = _ranked(block, weights, counts[-1].n_texts, counts[-1].n_terms, limit)
        found = found.union(texts.filter("doc_id IS NOT NULL").mapInArrow(ranked, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
