"""Corpus operators against brute-force versions on small made-up texts, odd rows included.

Words are random syllables; credentials, numbers and addresses are invented.
"""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    archive_revisits,
    edit_stability,
    fingerprints,
    html_text,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    queries,
    secrets,
    tokens,
)
from ledgerflow.llm.words import char_shingles_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns that clash with what operators add.
SCHEMA = "doc_id long, text string, source string, kept string, ids string, n_words string, n_dropped_lines string, component_id string"


def words(rng, n):
    return " ".join("".join(rng.choices(["ba", "ko", "mi", "ru", "te", "zé"], k=rng.randint(2, 4))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, *["x"] * 5) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (300, 120, 60, 40, 25, 8, 2)]
    near = base[0].split(" ")
    near[7] = "other"
    far = base[0].split(" ")
    far[::9] = ["x"] * len(far[::9])
    return [*base, base[0], base[0].upper().replace("É", "é"), " ".join(near), " ".join(far), None, "", " \n\t", words(rng, 30_000), base[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i + 1, text, f"s{i % 4}" if i % 5 else None) for i, text in enumerate(texts)]
    return table(spark, rows)


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_as_by_comparing_all(docs, texts, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size, percent).collect()}
    assert got == brute_components(dict(enumerate(texts, 1)), size, percent)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    rng = random.Random(1)
    base = words(rng, 100).split(" ")
    group = {i: " ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(20)}
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(group.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(group, 5, 80)


def test_quality_statistics_and_verdicts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts, 1):
        found = WORD.findall(text or "")
        assert (got[i].n_words, got[i].word_chars) == (len(found), sum(map(len, found)))
    assert got[1].kept and not got[6].kept and not got[12].kept
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_quality_rules_reject_what_they_name(spark):
    rng = random.Random(2)
    prose = words(rng, 200)
    cases = {1: prose, 2: prose.upper().replace("É", "E"), 3: " ".join(w + "###" for w in prose.split()), 4: "same " * 90, 5: "\n".join([words(rng, 9)] * 9)}
    got = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(list(cases.items()), "doc_id long, text string")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_capitals_are_weighed_against_letters_of_every_script():
    # Made-up sentences with a Latin abbreviation in them, and one that shouts.
    texts = ["компания IBM открыла новый офис", "η εταιρεία IBM άνοιξε", "افتتحت شركة IBM مكتبا جديدا", "公司IBM开设了新办公室", "КОМПАНИЯ ОТКРЫЛА офис", "𐐀𐐀𐐀 𐐨", "", "IBM ok"]
    assert quality_rules.RULES["shouting"](pa.array(texts)).tolist() == [False, False, False, False, True, True, False, True]


def test_fingerprints_of_edited_copies(docs, texts):
    got = {r.doc_id: r for r in edit_stability.edit_stability(docs).collect()}
    for i, text in enumerate(texts, 1):
        other = (texts[i - 2] if i > 1 else texts[-1]) or ""
        changed = edit_stability.edited(text or "", other)
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert got[1].fingerprint == got[8].fingerprint != got[2].fingerprint


@pytest.mark.parametrize("radius", [3, 8, fingerprints.RADIUS])
def test_radius_search_finds_all_pairs(spark, radius):
    rng = random.Random(3)
    numbers = [rng.getrandbits(128) for _ in range(30)]
    numbers += [n ^ sum(1 << b for b in rng.sample(range(128), k)) for n in numbers for k in (1, 3, 4, radius, radius + 1)]
    marks = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    got = {(r.query, r.found, r.distance) for r in fingerprints.within_radius(marks, marks, radius).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in numbers for b in numbers if (a ^ b).bit_count() <= radius}


def test_fingerprint_search_sends_no_table_of_keys_to_every_task(spark, capsys):
    marks = spark.range(50).select(F.md5(F.col("id").cast("string")).alias("fingerprint"))
    fingerprints.within_radius(marks, marks).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_with_a_few_words_changed_are_within_the_radius():
    rng = random.Random(13)
    texts = [" ".join(words(rng, 1) for _ in range(300)) for _ in range(60)]
    copies = []
    for text in texts:
        changed = text.split(" ")
        for at in rng.sample(range(300), 3):
            changed[at] = "altered"
        copies.append(" ".join(changed))
    made, others = (fingerprints.simhash(pa.array(x)) for x in (texts, copies))
    near = (1 - fingerprints.likeness(made, others)) * fingerprints.BITS <= fingerprints.RADIUS
    unrelated = (1 - fingerprints.likeness(made[1:], others[:-1])) * fingerprints.BITS <= fingerprints.RADIUS
    assert near.mean() > 0.95 and not unrelated.any()


def test_personal_data_patterns_and_links(spark):
    rng = random.Random(4)
    rows = [(i, f"{words(rng, 20)} call +48 601 555 {i:03d} or write ab{i}@mail.example.org {words(rng, 9)} 10.0.{i}.7 end") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a@b@c.d 1.2.3.4.5.6.7.8 400.1.1.1 4111 1111 1111 1111 " + "9" * 5000)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = lambda i: [(s.kind, rows_by[i][s.start:s.end]) for s in got[i].base]
    rows_by = dict(rows)
    assert kinds(3) == [("email", "ab3@mail.example.org"), ("ip", "10.0.3.7"), ("phone", "+48 601 555 003")]
    assert kinds(102) == [("email", "b@c.d"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert got[100].base == got[101].base == []


def test_the_field_carries_labels_to_repeated_numbers():
    weights = personal_data.learn(
        personal_data.Candidates(texts := [f"ring +4860155{i:04d} now, again +4860155{i:04d} or room {i % 90}" for i in range(300)],
                                 [personal_data.pattern_spans(t) for t in texts]))
    text = "ring +48601557777 today, later 601557777 works too, in room 12"
    added = personal_data.added_spans([text], [personal_data.pattern_spans(text)], weights)[0]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in added] == [("phone", "601557777")]


def _phone_weights():
    # Made-up numbers, whole and in groups, each twice.
    texts = [f"ring +4860155{i:04d} now, again +4860155{i:04d} or room {i % 90}" for i in range(300)]
    texts += [f"ring +48 601 55{i % 10} {i:03d} now, again +48 601 55{i % 10} {i:03d} or room {i % 90}" for i in range(300)]
    return personal_data.learn(personal_data.Candidates(texts, [personal_data.pattern_spans(t) for t in texts]))


def test_every_repetition_of_a_number_gets_its_label():
    text = "ring +48601557777 today" + ", later 601557777 works too" * 40 + ", in room 12"
    added = personal_data.added_spans([text], [personal_data.pattern_spans(text)], _phone_weights())[0]
    assert [text[a:b] for _, a, b in added] == ["601557777"] * 40


def test_numbers_in_groups_and_joined_are_the_same():
    text = "ring +48 601 555 003 today, later 601555003 works too, or 601 555 003 at night, in room 12"
    added = personal_data.added_spans([text], [personal_data.pattern_spans(text)], _phone_weights())[0]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in added] == [("phone", x) for x in ("601555003", "601", "555", "003")]


def test_secrets_as_by_scanning_all(spark):
    rows = [(1, 'x Password = "hunter22" é token: abc secret: token : abcdefgh'), (2, "AKIA" + "Z9" * 8 + " AKIASHORT"), (3, "é" * 5 + "0f" * 12 + "g" + "0f" * 5),
            (4, None), (5, ""), (6, "api_key='a.b-c_d'" * 3), (7, "pass word to ken")]
    got = {(r.doc_id, r.kind, r.start, r.end) for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    patterns = {"assign": (secrets.RULES[0].pattern, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    assert got == {(i, k, *m.span()) for i, t in rows for k, (p, g, n) in patterns.items() for m in re.finditer(p, t or "") if len(m[g]) >= n}


def test_trigram_queries():
    assert secrets.trigram_query("abcd") == [frozenset({frozenset({"abc", "bcd"})})]
    assert secrets.trigram_query("(abc|xyz)[0-9]+") == [frozenset({frozenset({"abc"}), frozenset({"xyz"})})]
    assert secrets.trigram_query("[0-9]+") == secrets.trigram_query("(abc)?x*") == []


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(1000, None, "a"), (1001, "", "empty")]
    got = mixing.mix(table(spark, rows)).toPandas()
    sums = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    assert (abs(sums.taken - sums.target) <= 20).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    assert mixing.mix(table(spark, rows).limit(0)).count() == 0


def test_repeated_lines_go_and_others_stay(spark):
    rng = random.Random(7)
    line, edited, own = (words(rng, 60) for _ in range(3))
    edited = line.replace(line.split(" ")[30], "altered", 1)
    rows = [(1, f"{own}\n{line}\nshort"), (2, f"{line} \n{words(rng, 30)}\nshort"), (3, edited), (4, None), (5, ""), (6, f"{own}x\n\n{line.upper()}")]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_repeated_lines(table(spark, [(*r, "s") for r in rows])).collect()}
    assert got[1] == (rows[0][1], 0) and got[4] == (None, 0) and got[5] == ("", 0)
    assert got[2] == (rows[1][1].split("\n", 1)[1], 1) and got[3] == ("", 1) and got[6][0].startswith("\n") is False
    assert line not in got[6][0].lower()


def test_lines_that_differ_late_in_their_words_stay(spark):
    rng = random.Random(14)
    links = [f"https://{rng.getrandbits(56):014x}" for _ in range(20)]
    numbers = [f"customer-number-{rng.randrange(10**6):06d} invoice-number-{rng.randrange(10**6):06d}" for _ in range(20)]
    rows = [(at, line, "s") for at, line in enumerate(links + numbers)]
    assert {r.n_dropped_lines for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()} == {0}


def test_a_shingle_begins_at_every_character():
    rng = random.Random(9)
    lines = ["".join(rng.choices("ab漢é𐐀 ", k=n)) for n in (0, 1, 7, 8, 9, 20, 300)]
    hashes, owner = char_shingles_of(pa.array(lines), 8)
    made = [(at, line[k:k + 8]) for at, line in enumerate(lines) for k in range(len(line) - 7)]
    assert owner.tolist() == [at for at, _ in made]
    known = {}
    assert all(known.setdefault(shingle, h) == h for (_, shingle), h in zip(made, hashes.tolist())) and len(set(known.values())) == len(known)


def test_lines_are_grouped_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    rng = random.Random(11)
    line = words(rng, 80).split(" ")
    lines = []
    for at in range(30):  # a chain: the first and the last share far less than neighbours do
        line[2 * at] = words(rng, 1)
        lines.append(" ".join(line))
    for n in (5, 9, 30):
        base = words(rng, n)
        lines += [base, base.upper().replace("É", "é"), base[1:], base[: len(base) * 2 // 3], base + " x", base]
    lines += ["short", "", words(rng, 3000)]
    order = rng.sample(lines, len(lines))
    docs = {i: "\n".join(order[at:at + 3]) for i, at in enumerate(range(0, len(order), 3))}
    form = lambda x: x.strip(" ").lower()
    sets = {x: {x[k:k + 8] for k in range(len(x) - 7)} for x in {form(x) for x in lines} if len(x) >= 20}
    label = {x: x for x in sets}
    for x in sets:
        for y in sets:
            if label[x] != label[y] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                old, new = label[y], label[x]
                label = {k: new if v == old else v for k, v in label.items()}
    seen, want = set(), {}
    for i, text in docs.items():
        kept = [x for x in text.split("\n") if form(x) not in sets or not (label[form(x)] in seen or seen.add(label[form(x)]))]
        want[i] = "\n".join(kept)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    assert got == want


def test_tokens_round_trip(docs, texts):
    ranks = queries.rank_file()
    got = {r.doc_id: r for r in tokens.decode(tokens.encode(docs, ranks), ranks).collect()}
    assert all(got[i].decoded == (None if t is None else t.encode()) for i, t in enumerate(texts, 1))
    encoding = tokens._encoding(open(ranks, "rb").read(), tokens.SPLIT_PATTERN)
    odd = "a  b\n\n c's 12　\x1c x " * 9000
    assert tokens.encode_text(encoding, odd).tolist() == encoding.encode_ordinary(odd)
    assert os.path.isfile(ranks)


def test_visible_text():
    page = """<title>t</title><style>.gone{display:none}</style><h1>Top</h1><p>one <b>two</b><p>three<br>four
    <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>fig<td>12</table><p class=gone>no<div hidden>no</div><script>no</script>&copy;"""
    assert html_text.visible_text(page) == "Top\n\none two\n\nthree\nfour\n\n- a\n- b\n  1. c\n\nName  Qty\nfig   12\n\n©"
    assert html_text.visible_text("") == "" and html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_style_rules_hide_only_where_their_media_condition_holds():
    sheet = """@charset "a{b"; @media print { .article { display: none } p { color: red } } @media (max-width: 600px) { .wide { display: none } }
    @media screen and (min-width: 40em) { .narrow { display: none; } .late { display: block } } .late { color: red }
    @media not all and (width < 900px), print { .either { visibility: hidden } } @supports (display: grid) { @media print { #no { display: none } } }
    .gone { color: red; display: none } @keyframes x { from { display: none } } .a { @media print { display: none } }"""
    assert html_text.hiding_selectors(sheet) == {".narrow", ".either", ".gone"}
    assert html_text.hiding_selectors(".menu{display:none}@media(min-width:768px){.menu{display:flex}}.x{display:none!important}.x{display:block}") == {".x"}
    page = "<style media=print>p{display:none}</style><style>@media print{.article{display:none}}</style><p class=article>text"
    assert html_text.visible_text(page) == "text"


def test_formulas_and_labels_of_drawings_are_shown():
    page = """<p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac12</annotation></semantics></math> holds
    <p><svg><title>no</title><defs/><desc>no</desc><defs><text>no</text></defs><rect/><text>left</text><text>right</text></svg> end"""
    assert html_text.visible_text(page) == "so x= 1 2 holds\n\nleft right end"


def test_revisits_take_the_latest_earlier_response(spark):
    def record(name, kind, day, tag, url="http://www.Example.com/a#x", body=""):
        status = "200 OK" if kind == "response" else "304 Not Modified"
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2024-01-{day:02d}T00:00:00Z\r\n\r\n"
                f'HTTP/1.1 {status}\r\nETag: "{tag}"\r\nX-Day: {day}\r\nContent-Length: {len(body)}\r\n\r\n{body}',)

    rows = [record("r1", "response", 1, "a", body="old"), record("r2", "response", 3, "b", "https://example.com/a", "new\r\n\r\npage"),
            record("v0", "revisit", 1, "a"), record("v1", "revisit", 2, "a"), record("v2", "revisit", 4, "b"), record("v3", "revisit", 5, "a"), (None,), ("",)]
    found = archive_revisits.resolve_revisits(archive_revisits.read_records(spark.createDataFrame(rows, "record string")))
    got = {r.record_id: (r.outcome, r.response_id, r.body) for r in found.collect()}
    assert got == {"v0": ("no_response", None, None), "v1": ("resolved", "r1", "old"), "v2": ("resolved", "r2", "new\r\n\r\npage"),
                   "v3": ("validator_mismatch", "r2", None)}
    headers = found.filter("record_id = 'v2'").first().http_headers
    assert "X-Day: 4" in headers and "Content-Length: 11" in headers


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (near_duplicates.near_duplicates(none), edit_stability.edit_stability(none), line_dedup.drop_repeated_lines(none),
                 secrets.find_secrets(none), personal_data.find_personal_data(none)):
        assert made.agg(F.count(F.lit(1))).first()[0] == 0
