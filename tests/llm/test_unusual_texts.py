"""Texts that are rare but real: scripts without spaces, and very long runs of white space. All are made up."""

import random

import pyarrow as pa
import pytest

from ledgerflow.llm import quality_rules, queries, tokens


def test_clean_texts_in_scripts_without_spaces_are_kept():
    rng = random.Random(4)
    article = lambda first, last, mark: "\n".join("".join(chr(rng.randint(first, last)) for _ in range(30)) + mark for _ in range(12))
    clean = [article(0x4E00, 0x9FA0, "。"), article(0x3042, 0x3093, "。"), article(0x0E01, 0x0E2E, ""), article(0x4E00, 0x9FA0, "。").replace("\n", "")]
    bad = ["你好。", "字" * 20, "漢字|||###" * 40, "x" * 900]
    kept = quality_rules._passed(pa.array([*clean, *bad]), list(quality_rules.RULES))
    assert kept.tolist() == [True] * len(clean) + [False] * len(bad)


@pytest.fixture(scope="module")
def encoding():
    return tokens._encoding(open(queries.rank_file(), "rb").read(), tokens.SPLIT_PATTERN)


@pytest.mark.parametrize("space", [" ", "\n", "\r\n", " \t　", " \x85"])
@pytest.mark.parametrize("around", ["{}", "a{}", "{}b", "It's{}1 2{}!", "x \x1c{}\x1fy"])
def test_long_white_space_encodes_as_the_library_does(encoding, space, around):
    text = around.replace("{}", space * 6000)
    ids = tokens.encode_text(encoding, text)
    assert ids.tolist() == encoding.encode_ordinary(text)


def test_a_million_line_feeds(encoding):
    text = "a" + "\n" * 1_000_000 + "b"
    ids = tokens.encode_text(encoding, text)
    assert encoding.decode_bytes(ids.tolist()).decode() == text
