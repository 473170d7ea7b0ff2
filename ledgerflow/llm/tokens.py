"""Byte-level BPE: texts to token ids and back, with the tiktoken library and a local rank file.

The rank file is read once on the driver and sent to the executors, which
therefore need no copy of it; its size is that of the vocabulary. A long text
is cut before a space or line feed that follows a visible character. The split
pattern always ends a piece there, so the ids are those of the whole text,
while the pattern matcher never meets a very long string. A long run of white
space is one piece of the pattern, but for its last character if text follows,
and is encoded as such without the matcher. Decoding joins the
ids' bytes as they are, whether or not they form valid UTF-8.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after which a text is cut at the next safe place.
PART_CHARS = 50_000
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")
# White space as the pattern's library knows it; Python's own class holds four characters more.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cuts a text into parts of at least ``size`` characters that encode as they do together."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of one text; strings that look like special tokens are ordinary text."""
    found, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in text_parts(text[start:run.start()])]
        found.append(np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32))
        start = end
    found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in text_parts(text[start:])]
    return np.concatenate(found)


def _with_binary(df: DataFrame, source: str, target: str, convert: Callable[[object], bytes]) -> DataFrame:
    """Adds or replaces the binary column ``target``; a null stays null."""
    schema = T.StructType([*(f for f in df.schema.fields if f.name != target), T.StructField(target, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                made = [None if x is None else convert(x) for x in part.column(source).to_pylist()]
                kept = [name for name in part.schema.names if name != target]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(made, pa.binary())], names=[*kept, target])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    An existing column of that name is replaced, all others are kept. A null
    text gives null, an empty text no ids.
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    return _with_binary(df, text, ids, lambda x: encode_text(_encoding(ranks.value, pattern), x).astype("<u4").tobytes())


def decode(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``decoded``: the raw bytes that the ids in column ``ids`` stand for. Null gives null."""
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    return _with_binary(
        df, ids, decoded, lambda x: _encoding(ranks.value, pattern).decode_bytes(np.frombuffer(x, dtype="<u4").tolist())
    )
