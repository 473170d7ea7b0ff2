"""Quality rules as a short-circuit cascade.

Each rule looks at a block of texts and says which it rejects. A text is kept
if no rule rejects it, so the order of the rules changes the cost and never
the verdict. On a sample of the corpus every rule's time and rejections are
measured; the rules then run by rejections per second, each only on the texts
that all earlier ones let pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import Words, shingles_of, text_blocks, words_of

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Rows that the costs and rejections of the rules are estimated on; the verdicts do not depend on it.
SAMPLE_ROWS = 2000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True
# By code point: 1 for capital letters, -1 for all other letters, those of scripts without capitals included.
_CAPITALS = np.zeros(0x110000, dtype=np.int8)
_CAPITALS[:0x40000] = [x.isalpha() and (1 if x.isupper() else -1) for x in map(chr, range(0x40000))]

# Scripts written without spaces between words, by first and last code point:
# Thai and Lao, Tibetan, Myanmar, Khmer, kana, and the Han blocks.
_UNSPACED = np.zeros(0x110000, dtype=np.int8)
for _first, _last in [
    (0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF),
]:
    _UNSPACED[_first:_last + 1] = 1
# Characters that such scripts count as a word, on average.
UNSPACED_WORD_CHARS = 2


def _per_text(words: Words, marks: np.ndarray) -> np.ndarray:
    """The sum of the marks on each text's bytes."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]


def word_chars(words: Words) -> np.ndarray:
    """Code points inside words, by text."""
    begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
    return np.bincount(words.text_of, begins[words.ends] - begins[words.starts], words.n_texts).astype(np.int64)


def symbols(words: Words) -> np.ndarray:
    return _per_text(words, _SYMBOL[words.data])


def _per_text_beyond_ascii(words: Words, table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """By text, the sum of what ``table`` holds for each character beyond ASCII, and of the other bytes' ``marks``."""
    at = np.flatnonzero(words.data >= 0xC0)
    padded = np.append(words.data, np.zeros(3, np.uint8)).astype(np.int32)
    lead, b, c, d = padded[at], *(padded[at + k] & 0x3F for k in (1, 2, 3))
    two, three, four = (lead & 0x1F) << 6 | b, (lead & 0xF) << 12 | b << 6 | c, (lead & 7) << 18 | b << 12 | c << 6 | d
    code = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
    marks[at] = table[np.minimum(code, len(table) - 1)]
    return _per_text(words, marks)


def capitals_over_others(words: Words) -> np.ndarray:
    """Capital letters less all other letters, by text."""
    return _per_text_beyond_ascii(words, _CAPITALS, np.where(words.data < 0x80, _CAPITALS[words.data], np.int8(0)))


def word_units(words: Words) -> np.ndarray:
    """Words by text, where characters of scripts without spaces make up words of their own."""
    if not (words.data >= 0xE0).any():
        return words.counts()
    return words.counts() + _per_text_beyond_ascii(words, _UNSPACED, np.zeros(len(words.data), np.int8)) // UNSPACED_WORD_CHARS


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words that lie in a window of ``size`` words found twice or more in their text, first occurrence included."""
    hashes, first = shingles_of(words, size)
    keys = (words.text_of[first].astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(words.n_texts, dtype=np.int64)
    again = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    return np.bincount(words.text_of[np.cumsum(change[:-1]) > 0], minlength=words.n_texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    found = np.zeros(len(texts), dtype=np.int64)
    for at, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        lines = text.split(b"\n")
        if len(set(lines)) < len(lines):
            lines = [line for line in lines if line.strip()]
            found[at] = len(lines) - len(set(lines))
    return found


def _too_short(texts: pa.Array) -> np.ndarray:
    return word_units(words_of(texts)) < MIN_WORDS


def _repetitive(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    return 100 * repeated_words(words) > MAX_REPEAT_PERCENT * words.counts()


def _symbol_ridden(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    return 10 * symbols(words) > 3 * word_units(words)


def _shouting(texts: pa.Array) -> np.ndarray:
    return capitals_over_others(words_of(texts)) > 0


def _stuttering(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    return 10 * np.bincount(words.text_of[1:][again], minlength=len(texts)) > 3 * words.counts()


def _odd_word_lengths(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    chars = word_chars(words)
    return (chars < 2 * words.counts()) | (chars > 20 * word_units(words))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = np.array([text.count(b"\n") + 1 for text in texts.cast(pa.binary()).to_pylist()], dtype=np.int64)
    return 2 * repeated_lines(texts) > lines


Rule = Callable[[pa.Array], np.ndarray]
RULES: dict[str, Rule] = {
    "too_short": _too_short,  # under 20 words
    "repetitive": _repetitive,  # over 30 % of the words in repeated windows
    "symbol_ridden": _symbol_ridden,  # more than three markup symbols for ten words
    "shouting": _shouting,  # more capitals than other letters, in any script
    "stuttering": _stuttering,  # over 30 % of the words equal the word before
    "odd_word_lengths": _odd_word_lengths,  # words under 2 or over 20 characters on average
    "repeated_lines": _repeated_lines,  # over half of the lines repeat earlier ones
}


def _passed(texts: pa.Array, order: list[str]) -> np.ndarray:
    """Runs the rules in order, each on what the ones before it let pass."""
    rows = np.arange(len(texts))
    for name in order:
        if not len(rows):
            break
        left = texts if len(rows) == len(texts) else texts.take(pa.array(rows))
        rows = rows[~RULES[name](left)]
    passed = np.zeros(len(texts), dtype=bool)
    passed[rows] = True
    return passed


def _tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start, stop in text_blocks(texts):
            part = texts.slice(start, stop - start)
            seconds, rejected = [], []
            for rule in RULES.values():
                began = time.perf_counter()
                rejected.append(int(rule(part).sum()))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_arrays([pa.array(list(RULES)), pa.array(seconds), pa.array(rejected)], names=["rule", "seconds", "rejected"])


def cascade_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` rows of ``docs(text)``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    tried = (
        docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .sample(share, seed=1)
        .mapInArrow(_tried, "rule string, seconds double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth"))
    )
    worth = {row["rule"]: row["worth"] for row in tried.collect()}  # one row for each rule
    return sorted(RULES, key=lambda name: (-worth.get(name, 0.0), name))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, order: list[str] | None = None, statistics: bool = True) -> DataFrame:
    """Adds ``kept`` and, with ``statistics``, the columns of ``STATISTICS`` to every row of ``docs(text, ...)``.

    Columns of these names are replaced, all others are kept. A null text
    counts as empty: no words, not kept. Rows do not influence each other.
    """
    order = cascade_order(docs) if order is None else order
    added = (*(STATISTICS if statistics else ()), "kept")
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, *(T.StructField(n, T.BooleanType() if n == "kept" else T.LongType()) for n in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for start, stop in text_blocks(texts):
                part = texts.slice(start, stop - start)
                made = []
                if statistics:
                    words = words_of(part)
                    made = [words.counts(), word_chars(words), symbols(words), repeated_lines(part), repeated_words(words)]
                made.append(_passed(part, order))
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in kept), *map(pa.array, made)], names=schema.names)

    return docs.select(*(f.name for f in kept)).mapInArrow(run, schema)
