"""Filings written to files and read back. All names and payments are made up."""

import datetime as dt
import glob
import xml.etree.ElementTree as ET

import pytest

from ledgerflow import jobs
from ledgerflow.sources import filings
from tests import sample

NS = {"tns": "http://jpk.mf.gov.pl/wzor/2019/09/27/09271/"}


@pytest.fixture(scope="module")
def folder(spark):
    lines = sample.lines()
    lines[0][9] = " Mąka\r\nżytnia <2>\t& \x01\"sól\" "
    lines[1][8] = "87,605"  # printed as 87.61, so the sum of the exact amounts would differ
    lines[2][8] = "1540,005"
    when = dt.datetime(2023, 6, 6)
    requests = [(1, "MK07", "202305", when, "xml"), (2, "mk07 ", "202305", when, None), (3, "MK07", "202305", when, "Headers "),
                (4, "MK99", "202305", when, "xml"), (5, "MK07", "202299", when, "xml"), (6, "MK08", "202305", when, "XML")]
    return sample.write_tables(spark, sample.headers(), lines, requests=requests)


def test_each_request_gets_one_checked_file(spark, folder, tmp_path):
    path = str(tmp_path / "filings")
    for _ in range(2):  # the second run replaces the files of the first
        rows = {r.request_id: r for r in jobs.write_filing_files(spark, folder, path).collect()}
        assert {i: (r.row_count, r.debits, r.valid) for i, r in rows.items()} == {
            1: (7, "5000.02", True), 2: (7, "5000.02", True), 4: (0, "0.00", True), 5: (0, "0.00", True), 6: (0, "0.00", True)}
        assert len(glob.glob(f"{path}/request_id=*/part-*")) == len({r.file_path for r in rows.values()}) == 5


def test_sections_and_texts_read_back(spark, folder, tmp_path):
    path = str(tmp_path / "filings")
    jobs.write_filing_files(spark, folder, path)
    (file,) = glob.glob(f"{path}/request_id=1/part-*")
    root = ET.parse(file).getroot()
    names = [element.tag.split("}")[1] for element in root]
    assert names == ["Naglowek", "Podmiot1", "NumerRachunku", "Salda", *["WyciagWiersz"] * 7, "WyciagCtrl"]
    assert root.find("tns:WyciagWiersz/tns:OpisOperacji", NS).text == " Mąka\r\nżytnia <2>\t& \"sól\" "
    assert [e.text for e in root.findall("tns:WyciagWiersz/tns:NumerWiersza", NS)] == ["A1", "A1", "A2", "B7", "C3", "C3", "C3"]
    read = {r.request_id: r for r in filings.read_filings(spark, path).collect()}
    assert read[1].rows[0].description == " Mąka\r\nżytnia <2>\t& \"sól\" "
    assert (read[1].tax_id, read[1].date_from, read[1].created_at) == ("7319999990", "2023-05-01", "2023-06-06T00:00:00.000")
    (unknown,) = glob.glob(f"{path}/request_id=4/part-*")
    assert [element.tag.split("}")[1] for element in ET.parse(unknown).getroot()] == ["WyciagCtrl"]


def test_damaged_and_wrong_files_are_not_valid(spark, folder, tmp_path):
    path = str(tmp_path / "filings")
    jobs.write_filing_files(spark, folder, path)
    text = open(glob.glob(f"{path}/request_id=1/part-*")[0], newline="").read()
    for number, changed in enumerate([text[:len(text) // 2], text.replace("5000.02", "5000.03"), text.replace(">7<", ">8<"), "\n", text.replace("</tns:Salda>", "")]):
        target = tmp_path / "changed" / f"request_id={number}"
        target.mkdir(parents=True)
        (target / "file.xml").write_text(changed, newline="")
    checked = filings.check_filings(spark, str(tmp_path / "changed")).collect()
    assert sorted((r.request_id, r.valid) for r in checked) == [(n, False) for n in range(5)]


def test_a_file_cut_inside_a_character_is_damaged_and_others_are_read(spark, folder, tmp_path):
    path = str(tmp_path / "filings")
    jobs.write_filing_files(spark, folder, path)
    whole = open(glob.glob(f"{path}/request_id=1/part-*")[0], "rb").read()
    for number, content in enumerate([whole, whole[:whole.index("ż".encode()) + 1] + b"\n"]):
        target = tmp_path / "archive" / f"request_id={number}"
        target.mkdir(parents=True)
        (target / "file.xml").write_bytes(content)
    rows = filings.import_filings(spark, str(tmp_path / "archive"), str(tmp_path / "imported")).collect()
    assert [r.request_id for r in rows] == [0] * 7
    assert [r.request_id for r in spark.read.parquet(str(tmp_path / "imported/damaged")).collect()] == [1]


def test_an_archive_is_read_back_into_one_table(spark, tmp_path):
    lines = sample.lines()
    lines[0][9], lines[1][9], lines[2][9] = " Mąka\r\nżytnia <2>\t& ", "", "  "
    when = [dt.datetime(2023, 6, d) for d in (9, 6, 9, 12)]
    requests = [(n, "MK07", "202305", t, "xml") for n, t in enumerate(when, start=1)]
    folder = sample.write_tables(spark, sample.headers(), lines, requests=requests)
    path, target = str(tmp_path / "filings"), str(tmp_path / "imported")
    jobs.write_filing_files(spark, folder, path)
    (newest,) = glob.glob(f"{path}/request_id=4/part-*")
    text = open(newest, newline="").read()
    open(newest, "w", newline="").write(text[:len(text) // 2])
    for checksum in glob.glob(f"{path}/request_id=4/.part-*.crc"):
        open(checksum, "wb").close()
    rows = sorted(filings.import_filings(spark, path, target).collect(), key=lambda r: r.ordinal)
    # Request 4 is damaged; 3 was created when 1 was and has the greater number.
    assert [(r.request_id, r.ordinal) for r in rows] == [(3, n) for n in range(1, 8)]
    assert [r.description for r in rows[:3]] == [" Mąka\r\nżytnia <2>\t& ", "", "  "]
    assert (rows[0].tax_id, rows[0].date_from, rows[0].op_date, str(rows[0].amount)) == (
        "7319999990", dt.date(2023, 5, 1), dt.date(2023, 5, 3), "212.40")
    assert [r.request_id for r in spark.read.parquet(f"{target}/damaged").collect()] == [4]
