"""Personal data in texts: patterns, and a skip-chain conditional random field over what they leave.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms. The same number often occurs again in a form that no
pattern accepts: without its country code, or cut differently. The random
field labels every word that holds a digit or an @ sign, the only words that
can be part of such data:

- a word's own features (which signs it has, how many digits, its neighbours)
  say how it looks;
- chain links tie it to the candidate before it;
- skip links tie all words of a document with the same characters, and all
  forms of the same number, to one of them, however far away: to the first
  inside a pattern's match if there is one. Numbers written in groups of
  digits count as a whole.

Loopy message passing over these links settles the labels of a document
together. Words inside a pattern's match are fixed to its kind; others are
added where the field is nearly sure. The field's weights are learned from the
patterns' own matches on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Documents that the field's weights are learned from.
SAMPLE_DOCS = 3000
MESSAGE_ROUNDS = 8
SURE = 0.9
# Kinds of links.
NEXT, SAME_WORD, SAME_NUMBER = range(3)
LINK_KINDS = 3
# Added to what is learned: the sample counts forms that no pattern accepts as no personal data, and so underrates these links.
SAME_NUMBER_WEIGHT = 4.0
# Digits by which forms of a number are found, and the most that a number in groups has.
LAST_DIGITS, MOST_DIGITS = 7, 19

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[0-9@][^ \t-\r]*")
_SEPARATORS = " \t\n\x0b\x0c\r"
_EDGE = "\"'`.,;:!?()[]{}<>#*$%&|"
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # kind's place in KINDS, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The patterns' matches by kind, then start; leftmost first and without overlaps within a kind."""
    found: list[Span] = []
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((0, start, end))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in match[0].split("."))):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _same_in_groups(run: list[tuple[int, str]], numbers: dict[str, tuple[int, str]]) -> Iterator[tuple[int, int]]:
    """``(word, first word of the match)`` for neighbouring groups of digits that together are a match's number, or its end."""
    for stop in range(2, len(run) + 1):
        joined, begin, anchor = "", 0, None
        for at in range(stop - 1, -1, -1):
            joined = run[at][1] + joined
            if len(joined) > MOST_DIGITS:
                break
            if len(joined) >= LAST_DIGITS:
                node, whole = numbers.get(joined[-LAST_DIGITS:], (None, ""))
                if not whole.endswith(joined):
                    break
                begin, anchor = at, node
        if anchor is not None:
            yield from ((node, anchor) for node, _ in run[begin:stop])


class Candidates:
    """The words of a batch of texts that the field labels, with their features and links."""

    FEATURES = 16

    def __init__(self, texts: list[str], spans: list[list[Span]]) -> None:
        self.doc: list[int] = []
        self.start: list[int] = []
        self.end: list[int] = []
        fixed: list[int] = []
        rows: list[list[int]] = []
        links: dict[tuple[int, int], int] = {}
        for number, text in enumerate(texts):
            places: dict[tuple[int, str], list[int]] = {}
            numbers: dict[str, tuple[int, str]] = {}  # of matches: first word and digits, by last digits
            groups: list[list[tuple[int, str]]] = [[]]  # runs of neighbouring groups of digits outside of matches
            before = -99
            last = None
            own = sorted((start, end, kind) for kind, start, end in spans[number])
            at = 0
            for match in _CANDIDATE.finditer(text):
                begin = match.start()
                while begin and text[begin - 1] not in _SEPARATORS:
                    begin -= 1
                raw = text[begin:match.end()]
                word = raw.strip(_EDGE)
                if not word:
                    continue
                node = len(rows)
                start = begin + len(raw) - len(raw.lstrip(_EDGE))
                while at < len(own) and own[at][1] <= start:
                    at += 1
                inside = at < len(own) and own[at][0] < start + len(word)
                fixed.append(own[at][2] + 1 if inside else 0)
                digits = sum(map(str.isdigit, word))
                near = start - before <= 2
                rows.append([
                    1, "@" in word, word[0] == "+" or text[start - 1:start] == "+", word.count(".") == 3, "." in word, "-" in word,
                    digits == len(word), digits <= 3, 4 <= digits <= 6, 7 <= digits <= 12, 13 <= digits <= 15, 16 <= digits <= 19,
                    digits > 19, any(map(str.isalpha, word)), near, "=" in raw or "/" in raw,
                ])
                if near:
                    links[node - 1, node] = NEXT
                before = start + len(word)
                self.doc.append(number)
                self.start.append(start)
                self.end.append(before)
                places.setdefault((SAME_WORD, word.lower()), []).append(node)
                if digits >= LAST_DIGITS:  # the same number with or without its first digits
                    places.setdefault((SAME_NUMBER, _NOT_DIGIT.sub("", word)[-LAST_DIGITS:]), []).append(node)
                if inside and KINDS[own[at][2]] in ("card", "phone") and own[at] != last:
                    last = own[at]
                    whole = _NOT_DIGIT.sub("", text[last[0]:last[1]])
                    numbers.setdefault(whole[-LAST_DIGITS:], (node, whole))
                    if digits < LAST_DIGITS:
                        places.setdefault((SAME_NUMBER, whole[-LAST_DIGITS:]), []).append(node)
                if inside or not near or not digits or rows[-1][1] or rows[-1][13]:
                    groups.append([])
                if not inside and digits and not rows[-1][1] and not rows[-1][13]:
                    groups[-1].append((node, _NOT_DIGIT.sub("", word)))
            for (kind, _), nodes in places.items():
                anchor = next((node for node in nodes if fixed[node]), nodes[0])
                links |= {(min(anchor, node), max(anchor, node)): kind for node in nodes if node != anchor}
            for run in groups if numbers else ():
                for node, anchor in _same_in_groups(run, numbers):
                    links[min(anchor, node), max(anchor, node)] = SAME_NUMBER
        self.fixed = np.array(fixed, dtype=np.int64)
        self.features = np.array(rows, dtype=np.float64).reshape(-1, self.FEATURES)
        self.links = np.array(list(links), dtype=np.int64).reshape(-1, 2)
        self.link_kind = np.array(list(links.values()), dtype=np.int64)


LABELS = len(KINDS) + 1


def _neighbour_labels(nodes: Candidates, labels: np.ndarray) -> np.ndarray:
    """How many neighbours of each label every node has by each kind of link; more than four count as four.

    Without that limit a word with hundreds of repetitions would make the steps of learning overshoot.
    """
    counts = np.zeros((len(labels), LINK_KINDS, LABELS))
    a, b = nodes.links.T
    np.add.at(counts, (a, nodes.link_kind, labels[b]), 1)
    np.add.at(counts, (b, nodes.link_kind, labels[a]), 1)
    return np.minimum(counts, 4).reshape(len(labels), LINK_KINDS * LABELS)


def learn(nodes: Candidates, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(unary, pairwise)`` that make each node's label likely given its features and neighbours."""
    inputs = np.concatenate([nodes.features, _neighbour_labels(nodes, nodes.fixed)], axis=1)
    truth = np.eye(LABELS)[nodes.fixed]
    weights = np.zeros((inputs.shape[1], LABELS))
    momentum = np.zeros_like(weights)
    for _ in range(steps if len(truth) else 0):
        scores = inputs @ weights
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        momentum = 0.9 * momentum + inputs.T @ (truth - likely) / len(truth) - 1e-4 * weights
        weights += 0.3 * momentum
    pairwise = weights[nodes.features.shape[1]:].reshape(LINK_KINDS, LABELS, LABELS)
    pairwise[SAME_NUMBER] += SAME_NUMBER_WEIGHT * np.eye(LABELS)
    return weights[:nodes.features.shape[1]], (pairwise + pairwise.transpose(0, 2, 1)) / 2


def beliefs(nodes: Candidates, unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Each node's label probabilities after loopy message passing; pattern matches keep their kind."""
    own = nodes.features @ unary
    known = nodes.fixed > 0
    own[known] = -50.0
    own[known, nodes.fixed[known]] = 50.0
    n = len(nodes.links)
    source = np.concatenate([nodes.links[:, 0], nodes.links[:, 1]])
    target = np.concatenate([nodes.links[:, 1], nodes.links[:, 0]])
    back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
    potential = pairwise[np.concatenate([nodes.link_kind, nodes.link_kind])]
    messages = np.zeros((2 * n, LABELS))
    total = own.copy()
    for _ in range(MESSAGE_ROUNDS if n else 0):
        sent = (total[source] - messages[back])[:, :, None] + potential
        top = sent.max(axis=1)
        fresh = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
    shares = np.exp(total - total.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def added_spans(texts: list[str], spans: list[list[Span]], weights: tuple[np.ndarray, np.ndarray]) -> list[list[Span]]:
    """For each text the spans that the field finds besides the patterns' matches."""
    nodes = Candidates(texts, spans)
    added: list[list[Span]] = [[] for _ in texts]
    if len(nodes.fixed):
        shares = beliefs(nodes, *weights)
        best = shares[:, 1:].argmax(axis=1)
        for node in np.flatnonzero((nodes.fixed == 0) & (shares[:, 1:].max(axis=1) > SURE)):
            added[nodes.doc[node]].append((int(best[node]), nodes.start[node], nodes.end[node]))
    return added


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Learns the field's weights from about ``sample_docs`` texts, each cut to its surroundings of digits and @ signs."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    # A window around candidates keeps the sample small: at most 2,000 characters of a text.
    snippet = F.regexp_extract(F.col("text").cast("string"), r"(?s)[^0-9@]{0,200}[0-9@].{0,1800}", 0)
    texts = [row[0] for row in docs.select(snippet.alias("text")).sample(share, seed=1).filter("text != ''").limit(2 * sample_docs).collect()]
    return learn(Candidates(texts, [pattern_spans(text) for text in texts]))


def find_personal_data(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs(doc_id, text, ...)``.

    Both are arrays of ``(kind, start, end)`` in code points, end exclusive:
    ``base`` the patterns' matches by kind and start, ``added`` what the random
    field adds, by start. A null or empty text has none.
    """
    weights = train(docs) if weights is None else weights
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = [text or "" for text in part.column("text").to_pylist()]
                base = [pattern_spans(text) for text in texts]
                columns = [
                    pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in rows], pa.list_(span))
                    for rows in (base, added_spans(texts, base, weights))
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "base", "added"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(run, f"doc_id long, base {kind}, added {kind}")
