"""Web archives: round trips, shared payloads, and recovery from damage."""

import gzip
import hashlib
import os
import random

import pytest

from conftest import spark
from leadtime.llm import warc

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

#: Made-up pages: shared large and small payloads, null and empty ones, repeated rows, odd addresses.
PAGES = [(1, "http://a.test/", "x" * 2000), (2, "http://b.test/", "x" * 2000), (7, "http://c.test/ \r\nd", "x" * 2000),
         (3, None, "short"), (4, "http://e.test/", "short"), (5, "http://f.test/", None), (6, "http://g.test/", ""),
         (8, "http://h.test/", "é\r\n\r\nWARC/1.1\r\nfalse start" * 90), (8, "http://h.test/", "é\r\n\r\nWARC/1.1\r\nfalse start" * 90),
         (None, "http://i.test/", "no id"), (9, "http://j.test/", "y" * 999), (10, "http://k.test/", "y" * 999)]


@pytest.fixture
def archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    warc.write_warc(pages, str(tmp_path))
    return str(tmp_path / "archives")


def test_round_trip(spark, archive):
    rows = warc.read_warc(spark, archive).collect()
    assert all(row.problem is None for row in rows)
    got = sorted((row.record_id, row.record_type, row.refers_to, row.payload_bytes, row.payload_digest,
                  None if row.payload is None else bytes(row.payload)) for row in rows)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit = page_id in (1, 2)
        expected.append((f"<urn:x-page:{'' if page_id is None else page_id}>", "revisit" if revisit else "response",
                         "<urn:x-page:7>" if revisit else None, len(payload), hashlib.sha1(payload).hexdigest(),
                         None if revisit else payload))
    assert got == sorted(expected)


def test_pages_table(spark):
    largest = {}
    pages = spark.read.parquet(f"{SMALL}/pages.parquet").collect()
    for page in pages:
        payload = (page.html or "").encode()
        if len(payload) >= 1000:
            largest[payload] = max(page.page_id, largest.get(payload, page.page_id))
    expected = []
    for page in pages:
        payload = (page.html or "").encode()
        first = largest.get(payload, page.page_id)
        expected.append((page.page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                         *(("response", None) if first == page.page_id else ("revisit", first))))
    assert sorted(map(tuple, warc.archived_pages(spark, SMALL).collect()), key=repr) == sorted(expected, key=repr)


def test_large_groups_are_looked_up_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LARGE_GROUP", 0.3)  # two of the three groups below are larger
    pages = spark.createDataFrame([(i, "u", "abc"[min(i % 10, 2)] * 1500) for i in range(50)],
                                  "page_id long, url string, html string")
    found = warc.shared_payloads(pages, str(tmp_path))
    assert {(r.page_id, r.original) for r in found.collect()} == {
        (i, 40 if i % 10 == 0 else 41 if i % 10 == 1 else 49) for i in range(50)}


def record(text):
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{text[:9]}>\r\n"
            f"Content-Length: {len(text)}\r\n\r\n{text}\r\n\r\n").encode()


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_damage_costs_only_the_records_hit(pack):
    """Random bytes of a made-up archive are overwritten, removed or added."""
    draw = random.Random(4)
    for _ in range(60):
        parts = [pack(record("".join(draw.choices("abc \n", k=draw.randint(20, 400))))) for _ in range(12)]
        hit = draw.choice([0, draw.randrange(12)])
        at = draw.choice([0, draw.randrange(len(parts[hit]) - 5)])
        change = draw.choice([b"", b"\0\0\0\0", b"WARC/1.0\r\n", bytes(50)])
        damaged = parts[hit][:at] + change + parts[hit][at + 4:]
        data = b"".join([*parts[:hit], damaged, *parts[hit + 1:]])
        found = list(warc.records(data))
        sound = [row["payload_digest"] for _, _, row in found if isinstance(row, dict)]
        for i, part in enumerate(parts):
            if i != hit:
                plain = part if pack is bytes else gzip.decompress(part)
                assert hashlib.sha1(plain.partition(b"\r\n\r\n")[2][:-4]).hexdigest() in sound
        # Every byte belongs to a record or to a gap.
        assert found[0][0] == 0 and found[-1][1] == len(data)
        assert all(one[1] >= other[0] for one, other in zip(found, found[1:]))


def test_gaps_are_reported(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("one") + b"junk junk" + record("two"))
    (tmp_path / "b.warc").write_bytes(b"")
    (tmp_path / "c.warc").write_bytes(b"no archive")
    rows = sorted(warc.read_warc(spark, str(tmp_path)).collect(), key=lambda r: (r.file, r.start))
    assert [(r.file[-6:], r.record_id, r.problem) for r in rows] == [
        ("a.warc", "<one>", None), ("a.warc", None, "no version line"), ("a.warc", "<two>", None),
        ("c.warc", None, "no version line")]
    assert rows[1].length == 9


def test_no_pages(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_warc(spark, f"{tmp_path}/archives").count() == 0
