"""Secrets in texts: a trigram index narrows each rule to the texts that can match, with DataFrame functions only.

From every rule's regular expression follows a Boolean query: trigrams of
which a matching text must hold all of one group. Postings of these trigrams
are drawn from the lower-case texts and intersected by document, and the
expression itself only runs on the documents that are left. A rule without
mandatory trigrams, such as a run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op  # the standard library's own reading of a pattern
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sets of strings beyond this size say too little to be worth a query.
MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the pattern's ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]{2,10}://[A-Za-z0-9._-]+:[^\x20\x09-\x0D/@]{6,}@"),
)

Query = list[frozenset[frozenset[str]]]


def _trigrams(strings: set[str]) -> Query:
    """What a text holding one of the strings must contain: nothing certain if one of them is too short."""
    groups = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)
    return [] if frozenset() in groups else [groups]


def _required(items) -> tuple[set[str] | None, Query]:
    """The exact lower-case strings that a parsed pattern can match, or None, and the query that its parts imply."""
    strings: set[str] | None = {""}
    exact, query = True, []
    for kind, value in items:
        inner: set[str] | None = None
        implied: Query = []
        if kind is op.LITERAL:
            inner = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            inner = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            inner, implied = _required(value[-1])
        elif kind is op.BRANCH:
            parts = [_required(part)[0] for part in value[1]]
            inner = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT:
            once, implied = _required(value[2])
            if value[:2] == (0, 1) and once is not None:
                inner = once | {""}
            implied = implied if value[0] else []
        query += implied
        joined = None if inner is None else {a + b for a in strings for b in inner}
        if joined is None or len(joined) > MOST_STRINGS:
            exact = False
            query += _trigrams(strings)
            strings = {""}
        else:
            strings = joined
    return (strings, query) if exact else (None, query + _trigrams(strings))


def trigram_query(pattern: str) -> Query:
    """Conditions that all hold for every text that the pattern matches, each a choice of groups of lower-case trigrams."""
    strings, query = _required(_parser.parse(pattern))
    return query + (_trigrams(strings) if strings is not None else [])


def postings(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """``(trigram, doc_id)``, once each: the index's entries for the given lower-case ASCII trigrams."""
    # Bytes are addressed directly; no byte of a longer character looks like ASCII.
    found = F.substring(F.col("bytes"), F.col("i"), F.lit(3)).cast("string")
    return (
        docs.select("doc_id", F.encode(F.lower("text"), "UTF-8").alias("bytes"))
        .filter(F.length("bytes") >= 3)
        .select("doc_id", "bytes", F.explode_outer(F.sequence(F.lit(1), F.length("bytes") - 2)).alias("i"))
        .select(found.alias("trigram"), "doc_id")
        .filter(F.col("trigram").isin(sorted(trigrams)))
        .distinct()
    )


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``(kind, doc_id)`` for the documents whose postings satisfy a kind's query."""
    trigrams = {t for query in queries.values() for groups in query for group in groups for t in group}
    held = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: Query) -> Column:
        has_all = lambda group: F.size(F.array_except(F.array(*map(F.lit, sorted(group))), "held")) == 0
        choices = (reduce(lambda a, b: a | b, map(has_all, sorted(groups, key=sorted))) for groups in query)
        return reduce(lambda a, b: a & b, choices)

    kinds = F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items()))
    return held.select("doc_id", F.explode(F.array_compact(kinds)).alias("kind"))


def _spans(texts: DataFrame, rule: Rule) -> DataFrame:
    """``(doc_id, kind, start, end)`` of the rule's matches in ``texts(doc_id, text)``.

    The pieces between matches give the positions: a match begins where all
    pieces and matches before it end.
    """
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    pieces = F.split("text", rule.pattern, -1)
    found = texts.filter(F.col("text").rlike(rule.pattern)).select(
        "doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.arrays_zip(F.transform(pieces, F.length).alias("gap"), matches.alias("match")))
    )
    before = Window.partitionBy("doc_id", "copy").orderBy("pos")
    size = F.length("col.match")
    end = F.sum(F.col("col.gap") + F.coalesce(size, F.lit(0))).over(before)
    value = F.regexp_extract("col.match", rule.pattern, rule.group)
    return (
        found.withColumn("end", end.cast("long"))
        .filter(F.length(value) >= rule.min_chars)
        .select("doc_id", F.lit(rule.kind).alias("kind"), (F.col("end") - size).alias("start"), "end")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, kind, start, end)`` for every secret in ``docs(doc_id, text, ...)``, in code points, end exclusive.

    Matches of one rule are leftmost first and do not overlap; those of
    different rules may. A null or empty text has none, and rows with a null
    id are not searched. Equal rows give their spans once; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter(
        "doc_id IS NOT NULL AND text != ''"
    )
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    narrowed = candidates(texts, queries) if queries else None
    found = []
    for rule in rules:
        own = texts
        if rule.kind in queries:
            own = texts.join(narrowed.filter(F.col("kind") == rule.kind).select("doc_id").distinct(), "doc_id", "left_semi")
        found.append(_spans(own, rule))
    return reduce(DataFrame.union, found).distinct()
