import gzip
import hashlib

import pytest

from sparkmart.llm import warc

LONG = "<p>é page</p>" * 100


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = [(1, "http://a.example/x y", LONG), (2, None, LONG), (5, "u", LONG), (3, "u", "short"),
             (4, "u", "short"), (6, "u", None), (7, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
             (8, "u", "x" * 20_000_000), (None, "u", LONG)]
    path = f"{tmp_path_factory.mktemp('archives')}/new"
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(table, path)
    return pages, path


def test_pages_come_back(spark, archive):
    pages, path = archive
    rows = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(pages) and "gap" not in {r["kind"] for r in rows.values()}
    for page_id, _, html in pages:
        row, payload = rows[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        if page_id in (1, 2):
            assert (row["kind"], row["refers_to"], row["payload"]) == ("revisit", "<urn:page:5>", None)
        else:
            assert (row["kind"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)


def test_archives_are_plain_gzip(archive):
    import glob
    content = b"".join(gzip.open(f).read() for f in glob.glob(f"{archive[1]}/part-*"))
    assert content.count(b"WARC-Record-ID") == len(archive[0])


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/new")
    assert warc.read_archives(spark, f"{tmp_path}/new").count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(packed):
    records = [warc.record(i, "u", hashlib.sha512(bytes([i])).hexdigest().encode() * 3, None, "2025-01-01T00:00:00Z") for i in range(6)]
    members = [gzip.compress(r, mtime=0) if packed else r for r in records]
    # Corrupted on purpose: a flipped byte, a cut record, and noise with a false start in it.
    flipped = members[1][:300] + bytes([members[1][300] ^ 1]) + members[1][301:]
    noise = b"noise \x1f\x8b\x08 WARC/1.0 noise"
    data = members[0] + flipped + members[2] + members[3][:250] + members[4] + noise + members[5]
    found = list(warc.salvaged(data))
    assert [r.get("record_id", "gap") for r in found] == [
        "<urn:page:0>", "gap", "<urn:page:2>", "gap", "<urn:page:4>", "gap", "<urn:page:5>"]
    assert [r["length"] for r in found if r["kind"] == "gap"] == [len(flipped), 250, len(noise)]
    assert sum(r["length"] for r in found) == len(data)


@pytest.mark.parametrize("url, packed", [("http://a.example/" + "x" * 100_000, True),
                                         ("http://a.example/" + "x" * 100_000, False),
                                         ("http://a.example/WARC/1.1", True),
                                         ("http://a.example/WARC/1.0", False)])
def test_odd_urls_come_back(url, packed):
    record = warc.record(1, url, b"page", None, "2025-01-01T00:00:00Z")
    found = list(warc.salvaged(gzip.compress(record, mtime=0) if packed else record))
    assert [(r["kind"], r.get("target_uri")) for r in found] == [("response", url)]


def test_files_without_records():
    assert list(warc.salvaged(b"")) == []
    assert list(warc.salvaged(b"WARC/1.1\r\n")) == [{"kind": "gap", "start": 0, "length": 10}]


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "u", LONG), (1, "u", LONG + "other"), (2, "u", LONG)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/new")
    found = sorted((r["kind"], r["payload_bytes"]) for r in warc.read_archives(spark, f"{tmp_path}/new").collect())
    size = len(LONG.encode())
    assert found == [("response", size), ("response", size + 5), ("revisit", size)]


def test_each_mark_is_searched_once():
    class Watched(bytes):
        searched = 0

        def find(self, mark, at=0, *end):
            found = super().find(mark, at, *end)
            Watched.searched += (len(self) if found < 0 else found) - at
            return found

    # Corrupted on purpose: every record lacks its last bytes.
    record = warc.record(1, "u", b"page " * 40, None, "2025-01-01T00:00:00Z")[:-9]
    data = Watched(record * 2_000)
    assert [r["kind"] for r in warc.salvaged(data)] == ["gap"]
    assert Watched.searched < 5 * len(data)
