"""Archive packages: exact round trip, ZIP64 directories, and damaged packages."""

import hashlib
import io
import zipfile

import pytest

from headcount.llm import jobs
from headcount.llm.warc import find_packages, package_members, read_index, read_records, write_packages

SCHEMA = "page_id long, url string, html string, digest string"


def test_pages_come_back_unchanged(spark, scratch):
    long, short = "<p>é🎉</p>" * 5000, "x" * 99
    pages = [
        (5, "http://a.example/ü b\r\nWARC-Type: x", long, "-"), (3, None, long, None), (9, "", long, "-"),
        (1, "http://a.example/1", short, "-"), (2, "http://a.example/2", short, "-"),
        (4, "http://a.example/4", None, "-"), (6, "http://a.example/6", "", "-"), (-7, "u", "y" * 100, ""),
    ]
    folder = f"{scratch}/archives"
    packages = write_packages(spark.createDataFrame(pages, SCHEMA), folder)
    assert sum(row.records for row in packages.collect()) == len(pages)
    assert find_packages(spark, folder).count() == packages.count()
    records = {r.record_id: r for r in read_records(read_index(packages)).collect()}
    assert len(records) == len(pages)
    for page_id, _, html, _ in pages:
        record, payload = records[f"urn:page:{page_id}"], (html or "").encode()
        revisit = html == long and page_id != 3
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:3" if revisit else None)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.payload == (None if revisit else payload)


def test_pages_without_an_id_or_with_the_same_one(spark, tmp_path):
    """Every payload is kept: page 5 once repeats page 3 and once does not."""
    same, other = "<p>same</p>" * 20, "<p>other</p>" * 20
    pages = [(3, "u", same), (5, "u", same), (5, "u", other), (None, "u", same), (None, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.archive_pages(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((str(r.page_id), r.payload_digest, r.record_type) for r in got) == sorted(
        [("3", digest(same), "response"), ("5", digest(same), "revisit"), ("5", digest(other), "response"),
         ("None", digest(same), "response"), ("None", digest(""), "response")]
    )
    assert {r.refers_to for r in got if r.record_type == "revisit"} == {3}


def test_only_chosen_records_are_fetched(spark, scratch):
    pages = [(i, f"http://a.example/{i}", f"text {i}", None) for i in range(50)]
    packages = write_packages(spark.createDataFrame(pages, SCHEMA), f"{scratch}/chosen")
    chosen = read_index(packages).where("url = 'http://a.example/31'")
    assert [bytes(r.payload) for r in read_records(chosen).collect()] == [b"text 31"]


def test_a_task_fills_several_packages(spark, scratch):
    pages = [(i, f"http://a.example/{i}", f"text {i}", None) for i in range(10)]
    table = spark.createDataFrame(pages, SCHEMA).coalesce(1)
    packages = write_packages(table, f"{scratch}/several", package_bytes=1000)
    assert 1 < packages.count() < len(pages)
    texts = [bytes(r.payload).decode() for r in read_records(read_index(packages)).collect()]
    assert sorted(texts) == [html for _, _, html, _ in pages]


def test_no_pages_make_no_package(spark, scratch):
    packages = write_packages(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_records(read_index(packages)).collect() == []


def test_directory_with_64_bit_fields():
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as package:
        package.comment = b"a comment"
        for i in range(70_000):  # more members than a plain directory can count
            package.writestr(f"{i}", b"%d" % i)
    members = package_members(made)
    assert len(members) == 70_000
    last = members["69999"]
    assert last.stored and made.getvalue()[last.start : last.start + last.size] == b"69999"


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP file"):
        package_members(io.BytesIO(b"plain text"))
