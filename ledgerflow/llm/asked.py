"""Small sets of texts that are held against a whole corpus, such as search queries or benchmark items.

Their terms are sent to all tasks. The set is read in blocks of a bounded
size, so that neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import IN_TERM, words_of

BLOCK_CHARS = 8_000_000


@dataclass
class AskedTexts:
    """The hashed terms of some texts, one text after the other; texts without terms are left out."""

    ids: pa.Array  # each text's id
    hashes: np.ndarray
    starts: np.ndarray  # where each text's terms begin, and their number

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def asked_blocks(texts: DataFrame, id_column: str, text_column: str = "text", chars: int = BLOCK_CHARS) -> Iterator[AskedTexts]:
    """The texts in blocks of about ``chars`` characters; at least one block, which may be empty. Equal rows count once."""
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    n_blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // chars + 1
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    for number in range(n_blocks):
        rows = texts.filter((block == number) & F.col("text").isNotNull()).distinct().orderBy("id", "text").toArrow()
        column = rows.column("text").combine_chunks()
        words = words_of(pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column, lower=True, in_word=IN_TERM)
        sizes = words.counts()
        held = np.flatnonzero(sizes)
        ids = rows.column("id").combine_chunks()
        ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
        yield AskedTexts(ids.take(pa.array(held)), words.hashes, np.concatenate([[0], np.cumsum(sizes[held])]))
