"""Benchmark decontamination by suffix arrays of the training texts.

The corpus is searched in shards of a few megabytes. A shard's words form one
sequence, with a mark between texts, and its suffix array lists all places in
the order of the words that begin there. Every suffix of every benchmark item
is then looked up by binary search, word by word: the range of places that
begin as the suffix does shrinks with each word, and the last range that is not
empty tells its longest verbatim match and where that is.

Two answers come from this. ``find_contamination`` marks the words of each
document that lie in a run of ``window`` words shared with an item, and
``longest_matches`` tells how much of each item the corpus holds.
``decontaminate`` removes the documents that share such a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.llm.asked import AskedTexts, asked_blocks
from ledgerflow.llm.words import IN_TERM, Words, text_blocks, words_of

WINDOW = 10

_HITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class Shard:
    """A suffix array over the words of a block of texts, as far as a set of items knows them."""

    def __init__(self, words: Words, known: np.ndarray, depth: int):
        self.n_texts = words.n_texts
        # A mark, 0, follows each text. Words that no item has share the number 1.
        self.words = np.zeros(len(words.hashes) + words.n_texts, dtype=np.int64)
        self.words[np.arange(len(words.hashes)) + words.text_of] = numbered(words.hashes, known)
        begins = np.cumsum(words.counts() + 1)
        self.begins = np.concatenate([[0], begins])
        self.order = suffix_array(self.words, depth)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, side="right") - 1

    def _edge(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
        """Within each range, the first suffix whose word at ``depth`` is not below the given one."""
        low, high = low.copy(), high.copy()
        last = len(self.words) - 1
        while (low < high).any():
            middle = (low + high) // 2
            at = self.order[np.minimum(middle, last)] + depth
            below = (np.where(at <= last, self.words[np.minimum(at, last)], 0) < word) & (low < high)
            low = np.where(below, middle + 1, low)
            high = np.where(below, high, np.minimum(middle, high))
        return low

    def search(self, items: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each asked run of item words, how many of its first words the shard holds together, and the range of suffixes."""
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), len(self.words), dtype=np.int64)
        matched = np.zeros(len(starts), dtype=np.int64)
        going = np.flatnonzero(lengths > 0)
        depth = 0
        while len(going):
            word = items[starts[going] + depth]
            first = self._edge(low[going], high[going], depth, word)
            after = self._edge(first, high[going], depth, word + 1)
            held = after > first
            going = going[held]
            low[going], high[going] = first[held], after[held]
            depth += 1
            matched[going] = depth
            going = going[lengths[going] > depth]
        return matched, low, high


def numbered(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The number of each word among the sorted ``known`` ones, from 2; 1 for all others."""
    if not len(known):
        return np.ones(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 2, 1)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``words``, numbers below 2**31, in the order of the ``depth`` words, at least, that begin there.

    Each pass sorts by as many ranks of the pass before as fit into 63 bits, so the sorted depth grows by that factor.
    """
    rank, span = words, 1
    while True:
        bits = max(1, int(rank.max(initial=0)).bit_length())
        ranks = max(2, 63 // bits)
        key = np.zeros(len(words), dtype=np.int64)
        for k in range(ranks):
            key <<= bits
            key[:max(0, len(words) - k * span)] |= rank[k * span:]
        order = np.argsort(key, kind="stable")
        span *= ranks
        if span >= depth or not len(words):
            return order
        ordered = key[order]
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])


def _windows(items: AskedTexts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and item of every run of ``window`` words; a shorter item is a run of its own."""
    sizes = items.sizes()
    runs = np.maximum(sizes - window, 0) + 1
    owner = np.repeat(np.arange(len(sizes)), runs)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    return items.starts[owner] + within, np.minimum(sizes, window)[owner], owner


def _found(shard: Shard, numbers: np.ndarray, windows: tuple[np.ndarray, ...]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Which of the shard's words lie in a window, and the items found in each text that has one."""
    starts, lengths, owner = windows
    matched, low, high = shard.search(numbers, starts, lengths)
    whole = np.flatnonzero(matched == lengths)
    # Equal windows of several items have one range, which is gone through once.
    ranges, of_range = np.unique(np.stack([low[whole], high[whole], lengths[whole]]), axis=1, return_inverse=True)
    edges = np.zeros(len(shard.words) + 1, dtype=np.int64)
    found: dict[int, list[int]] = {}
    for number, (first, after, length) in enumerate(ranges.T):
        places = shard.order[first:after]
        edges[places] += 1
        edges[places + length] -= 1
        for text in np.unique(shard.text_of(places)).tolist():
            found.setdefault(text, []).append(number)
    by_range = np.argsort(of_range.reshape(-1), kind="stable")
    cuts = np.searchsorted(of_range.reshape(-1)[by_range], np.arange(ranges.shape[1] + 1))
    items = owner[whole[by_range]]
    return np.cumsum(edges[:-1]) > 0, {
        text: np.unique(np.concatenate([items[cuts[r]:cuts[r + 1]] for r in numbers])) for text, numbers in found.items()
    }


def _spans(marks: np.ndarray) -> list[dict[str, int]]:
    edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return [{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())]


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.fill_null(batch.column("text").cast(pa.string()), "")


def _marked(block: Broadcast, window: int, schema: pa.Schema, earlier: bool):
    """Adds the marks of one block of items, to those of ``earlier`` blocks if there were any."""
    n_words, hits, items_found = schema.names[-3:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: AskedTexts = block.value
        ids = items.ids.to_pylist()
        known = np.unique(items.hashes)
        numbers, windows = numbered(items.hashes, known), _windows(items, window)
        for batch in batches:
            texts = _texts(batch)
            for start, stop in text_blocks(texts):
                part = batch.slice(start, stop - start)
                words = words_of(texts.slice(start, stop - start), lower=True, in_word=IN_TERM)
                shard = Shard(words, known, window)
                marks, found = _found(shard, numbers, windows)
                in_text = [[ids[i] for i in found.get(text, ())] for text in range(len(part))]
                if earlier:
                    for text, (spans, others) in enumerate(zip(part.column(hits).to_pylist(), part.column(items_found).to_pylist())):
                        in_text[text] += others
                        for span in spans:
                            marks[shard.begins[text] + span["start"]:shard.begins[text] + span["end"]] = True
                held = [text for text in range(len(part)) if in_text[text]]
                spans = {text: _spans(marks[shard.begins[text]:shard.begins[text + 1]]) for text in held}
                made = {
                    n_words: pa.array(words.counts()),
                    hits: pa.array([spans.get(text, []) for text in range(len(part))], schema.field(hits).type),
                    items_found: pa.array(in_text, schema.field(items_found).type),
                }
                yield pa.RecordBatch.from_arrays([made[n] if n in made else part.column(n) for n in schema.names], names=schema.names)

    return run


def _with_marks(docs: DataFrame, items: DataFrame, window: int, prefix: str = "") -> DataFrame:
    spark = docs.sparkSession
    added = [T.StructField(f"{prefix}n_words", T.LongType()), T.StructField(f"{prefix}hits", _HITS)]
    added.append(T.StructField(f"{prefix}items", T.ArrayType(items.schema["item_id"].dataType)))
    schema = T.StructType([*(f for f in docs.schema.fields if f.name not in {a.name for a in added}), *added])
    for number, block in enumerate(asked_blocks(items, "item_id")):
        docs = docs.mapInArrow(_marked(spark.sparkContext.broadcast(block), window, to_arrow_schema(schema), number > 0), schema)
    return docs


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``hits`` and ``items`` to ``docs(text, ...)``, given benchmark ``items(item_id, text)``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. ``hits`` are the stretches
    of a document's words, counted from 0 and without the end, that lie in a run of ``window`` words that an item has
    too; an item of fewer words is one such run. ``items`` are the ids of these items, each once.

    A null or empty text has no words and no hits, nor has an item without words. Rows are judged one by one, so
    repeated ones get the same answer. Columns with the added names are replaced, all others are kept.
    """
    marked = _with_marks(docs, items, window)
    return marked.withColumn("items", F.array_distinct("items"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no run of ``window`` words with an item, with their columns unchanged."""
    return _with_marks(docs, items, window, "_found_").filter(F.size("_found_hits") == 0).select(*docs.columns)


def _longest(block: Broadcast):
    """Each item's longest match in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: AskedTexts = block.value
        known = np.unique(items.hashes)
        numbers, sizes = numbered(items.hashes, known), items.sizes()
        starts = np.arange(len(numbers))
        left = np.repeat(items.starts[1:], sizes) - starts
        for batch in batches:
            texts, doc_ids = _texts(batch), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, stop in text_blocks(texts):
                shard = Shard(words_of(texts.slice(start, stop - start), lower=True, in_word=IN_TERM), known, int(sizes.max(initial=1)))
                matched, low, high = shard.search(numbers, starts, left)
                rows = []
                for item, (a, b) in enumerate(zip(items.starts[:-1], items.starts[1:])):
                    best = a + int(np.argmax(matched[a:b]))
                    if matched[best]:
                        places = shard.order[low[best]:high[best]]
                        text = shard.text_of(places)
                        at = int(np.lexsort((places, doc_ids[start + text]))[0])
                        rows.append((item, best - a, matched[best], doc_ids[start + text[at]], places[at] - shard.begins[text[at]]))
                columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(5)]
                yield pa.RecordBatch.from_arrays(
                    [items.ids.take(columns[0]), *columns[1:]], names=["item_id", "item_word", "n_words", "doc_id", "doc_word"]
                )

    return run


def longest_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, n_words, doc_id, doc_word, item_word)``: the longest run of words that each item shares with a document.

    The run begins at the item's word ``item_word`` and the document's word ``doc_word``, counted from 0. Of several
    runs of that length the one in the document with the smallest id is given. Items that share no word, or have none,
    are left out, as are documents without an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    id_type = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", id_type), *(T.StructField(n, T.LongType()) for n in ("item_word", "n_words", "doc_id", "doc_word"))])
    found = None
    for block in asked_blocks(items, "item_id"):
        part = texts.mapInArrow(_longest(docs.sparkSession.sparkContext.broadcast(block)), schema)
        found = part if found is None else found.union(part)
    best = F.min(F.struct((-F.col("n_words")).alias("less"), "doc_id", "doc_word", "item_word", "n_words"))
    return found.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.n_words", "best.doc_id", "best.doc_word", "best.item_word")
