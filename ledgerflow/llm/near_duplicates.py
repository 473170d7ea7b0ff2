"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

1. Every document's set of word shingles gets a signature of 64 places and a
   128-bit key of the whole set. Documents with equal sets form one class,
   which its smallest id represents from here on, so that thousands of copies
   cost as much as one document.
2. The signature is cut into 16 bands of 4 places. Representatives that agree
   in a band share a bucket. At a similarity of 0.85 two sets miss each other
   in all bands once in about 100,000 times; at 0.8 once in 4,000.
   Buckets with the same members are looked at once.
3. The texts of a bucket's members meet in one task, where all their pairs are
   compared on full sets. A bucket above ``BLOCK_ROWS`` members or
   ``BLOCK_CHARS`` characters is cut into blocks, and each pair of blocks is
   a task's work of its own: no task ever holds a whole hot group. A task
   returns, for each text, the smallest id that it reaches there: a row for
   each member, not one for each pair.
4. These links, all of them confirmed, are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.superminhash import PLACES, signatures
from ledgerflow.llm.words import mix, shingles_of, text_blocks, words_of
from ledgerflow.operators.components import connected_components
from ledgerflow.session import materialize

BAND_PLACES = 4
BLOCK_ROWS = 256
BLOCK_CHARS = 4_000_000
# Gives the distinct elements of each text of an Arrow column, ordered by text, and the text of each.
Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_ELEMENT_BITS = np.uint64(52)
_ELEMENT_MASK = np.uint64((1 << 52) - 1)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, ordered by text, and the text of each. Texts are below 4096."""
    words = words_of(texts, lower=True)
    hashes, first = shingles_of(words, size, short_whole=True)
    return distinct_elements(hashes, words.text_of[first])


def distinct_elements(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their texts."""
    keys = (owner.astype(np.uint64) << _ELEMENT_BITS) | (hashes & _ELEMENT_MASK)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & _ELEMENT_MASK, (keys >> _ELEMENT_BITS).astype(np.int64)


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, stop in text_blocks(texts):
                elements, owner = _sets(texts.slice(start, stop - start), size)
                n = stop - start
                bands = signatures(elements, owner, n).reshape(n, PLACES // BAND_PLACES, BAND_PLACES)
                folded = np.zeros(bands.shape[:2], dtype=np.uint64)
                for k in range(BAND_PLACES):
                    folded = mix(folded + bands[:, :, k], k + 1)
                keys = []
                for seed in (3, 5):  # sums do not depend on the order of a set's elements
                    sums = np.concatenate([[0], np.cumsum(mix(elements, seed))]).astype(np.uint64)
                    cut = np.searchsorted(owner, np.arange(n + 1))
                    keys.append((sums[cut[1:]] - sums[cut[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, n),
                        pa.array(np.bincount(owner, minlength=n)),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, folded.size + 1, folded.shape[1], dtype=np.int32)),
                            pa.array(folded.reshape(-1).view(np.int64)),
                        ),
                    ],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return run


def _reached(ids: np.ndarray, elements: np.ndarray, owner: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest id that links of at least ``percent`` similarity reach from it.

    Sets that are already joined are not compared again, so a group that resembles its first member costs one pass.
    """
    n = len(ids)
    _, dense = np.unique(elements, return_inverse=True)
    cut = np.searchsorted(owner, np.arange(n + 1))
    sizes = np.diff(cut)
    mark = np.zeros(int(dense.max()) + 1, dtype=np.int64)
    label = np.arange(n)
    for i in range(n - 1):
        apart = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        # No more than the smaller set can be common to both.
        apart = apart[100 * np.minimum(sizes[i], sizes[apart]) >= percent * np.maximum(sizes[i], sizes[apart])]
        if not len(apart):
            continue
        own = dense[cut[i]:cut[i + 1]]
        mark[own] = 1
        begins = np.cumsum(sizes[apart]) - sizes[apart]
        places = np.arange(sizes[apart].sum()) + np.repeat(cut[apart] - begins, sizes[apart])
        common = np.add.reduceat(mark[dense[places]], begins)
        mark[own] = 0
        linked = apart[100 * common >= percent * (sizes[i] + sizes[apart] - common)]
        if len(linked):
            joined = np.unique(np.append(label[linked], label[i]))
            label[np.isin(label, joined)] = joined[0]
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _verified(sets: Sets, percent: int):
    """Compares the members of each cell; its rows lie together, a cell may span batches."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        cells = rows.column("cell").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        ids = rows.column("doc_id").to_numpy()
        texts = rows.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        found = [np.empty((2, 0), np.int64)]
        for start, stop in zip(edges[:-1], edges[1:]):
            elements, owner = sets(texts.slice(start, stop - start))
            near = _reached(ids[start:stop], elements, owner, percent)
            moved = near != ids[start:stop]
            found.append(np.stack([ids[start:stop][moved], near[moved]]))
        src, dst = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            cells = batch.column("cell").to_numpy()
            last = int(np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))[-1])
            if last or (kept and kept[-1].column("cell")[-1].as_py() != cells[0]):
                yield links(pa.Table.from_batches([*kept, batch.slice(0, last)]))
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield links(pa.Table.from_batches(kept))

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text, ...)``.

    Words are compared with A-Z in lower case. Two documents are linked when
    the shingles of ``size`` words that they share make up at least
    ``percent`` of all that they have; a text of fewer words counts as one
    shingle. ``component_id`` is the smallest id that links reach, and the
    document with that id is ``kept``.

    A null, empty or wordless text has no shingles and no links. A row with a
    null id is its own component, null, and is kept. Rows that share an id
    are one document if their texts are equal; with different texts they fall
    into one component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = materialize(
        texts.mapInArrow(_signed(size), "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>"), "signatures"
    )
    set_key = ["n_shingles", "key_1", "key_2"]
    classes = (
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*set_key).agg(F.min("doc_id").alias("class_id"))
    )
    members = signed.select("doc_id", *set_key).join(classes, set_key, "left").select("doc_id", "n_shingles", "class_id")
    members = materialize(members, "classes")
    firsts = members.filter("doc_id = class_id").select("doc_id").distinct()
    links = confirmed_links(texts, signed.join(firsts, "doc_id", "left_semi"), partial(_sets, size=size), percent)
    found = connected_components(links).select(F.col("node").alias("class_id"), "component")
    return members.join(found, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "class_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "class_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def confirmed_links(texts: DataFrame, signed: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Confirmed links ``(src, dst)`` between the ``texts(doc_id, text)`` that agree in a band of ``signed(doc_id, bands)``.

    ``sets`` gives the elements that are compared.
    """
    places = signed.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", F.xxhash64("band", "value").alias("bucket")
    ).repartition("bucket")  # one shuffle for both uses: hardly any bucket could be summed up before it
    shared = (
        places.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"), F.expr("bit_xor(xxhash64(doc_id))").alias("who"))
        .filter("n > 1")
        .groupBy("n", "least", "who")  # buckets of different bands often hold the same documents
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    placed = materialize(places.join(shared, "bucket"), "buckets")
    # A merge join at every size: the candidates are a share of the corpus, not a table to broadcast.
    wanted = texts.join(placed.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    wanted = materialize(wanted, "candidate-texts")
    sized = placed.join(wanted.select("doc_id", F.length("text").alias("chars")), "doc_id")
    blocks = (
        sized.groupBy("bucket")
        .agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
        .withColumn("blocks", F.greatest("blocks", F.lit(1)))
    )
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int")
    cells = (
        placed.join(blocks, "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("doc_id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    return (
        cells.join(wanted, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .select("cell", "doc_id", "text")
        .mapInArrow(_verified(sets, percent), "src long, dst long")
        .distinct()
    )
