"""Delivered files in several runs. File contents are made up."""

import datetime as dt

import pytest

from ledgerflow.sources.staged_files import FileStage

RAW = "file_name string, batch_id bigint, kind string, received_at timestamp_ntz, content binary"


def content(rows, fields=12):
    return "\r\n".join(["\t".join(["Nazwa"] * fields), *("\t".join([f"ł{row}", *["x"] * (fields - 1)]) for row in rows), ""]).encode("cp1250")


def file(name, batch, day, data, kind="lines"):
    return (name, batch, kind, dt.datetime(2023, 5, day), data)


@pytest.fixture
def stage(spark, tmp_path):
    return FileStage(spark, str(tmp_path / "stage"))


def staged(spark, stage, *rows):
    report = stage.stage(spark.createDataFrame(rows, RAW))
    assert report.columns == ["file_name", "batch_id", "kind", "status", "problem", "staged_rows"]
    return {r.file_name: (r.status, r.problem, r.staged_rows) for r in report.collect()}


def lines(stage):
    return sorted((r.batch_id, r.row_no, r.line_no) for r in stage.rows("lines").collect())


def test_newest_file_counts_and_bad_files_stage_nothing(spark, stage):
    bad, short = content([1]) + b"\x81\r\n", content([1]) + b"a\tb\r\n"
    got = staged(
        spark, stage,
        file("a", 1, 1, content([1, 2])), file("b", 1, 2, content([3])), file("c", 1, 2, content([4, 5])),
        file("d", 2, 1, content([1])), file("e", 2, 2, bad), file("f", 3, 1, short), file("g", 4, 1, content([])),
        file("h", 4, 1, content([1, 2, 3], 11), "headers"), file("i", 5, 1, b"", "other"), file("j", 6, 1, short + bad),
    )
    assert got == {
        "a": ("replaced", None, 0), "b": ("replaced", None, 0), "c": ("staged", None, 2), "d": ("replaced", None, 0),
        "e": ("rejected", "undecodable", 0), "f": ("rejected", "short_line", 0), "g": ("staged", None, 0), "h": ("staged", None, 3),
        "j": ("rejected", "undecodable", 0),
    }
    assert lines(stage) == [(1, 1, "ł4"), (1, 2, "ł5")]
    assert stage.rows("headers").count() == 3
    assert {(r.batch_id, r.detail_count) for r in stage.log.entries().collect()} == {(2, 1), (3, 1), (6, 1)}


def test_later_runs_replace_and_reject_what_was_staged(spark, stage):
    first = [file("a", 1, 1, content([1, 2])), file("b", 2, 1, content([3])), file("c", 3, 3, content([4]))]
    staged(spark, stage, *first)
    before = lines(stage)
    assert staged(spark, stage, *first) == {"a": ("staged", None, 2), "b": ("staged", None, 1), "c": ("staged", None, 1)}
    assert lines(stage) == before == [(1, 1, "ł1"), (1, 2, "ł2"), (2, 1, "ł3"), (3, 1, "ł4")]
    assert staged(spark, stage, file("d", 1, 2, content([7])), file("e", 2, 2, b"x\r\ny\r\n"), file("f", 3, 2, content([8]))) == {
        "d": ("staged", None, 1), "e": ("rejected", "short_line", 0), "f": ("replaced", None, 0)}
    assert lines(stage) == [(1, 1, "ł7"), (3, 1, "ł4")]
