import base64
import hashlib

import zstandard

from slotmart.llm.warc import _open, read_records, read_seek_table, write_archives


def test_round_trip(spark):
    # Pages made up for this test.
    html = ["<p>one</p>", "<p>one</p>", None, "", "é" * 70_000, "<p>one</p>", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x.test/{i}", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, file string")
    index = write_archives(pages, frame_bytes=1000)
    got = {r.page_id: r for r in read_records(index).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", last))
        assert r.payload == (bytearray(data) if last == i else None)
        assert r.url == (None if i == 4 else f"http://x.test/{i}")
    for (name,) in index.select("file").distinct().collect():
        files, path = _open(name)
        data = files.open_input_file(path).read()
        sizes = read_seek_table(data)
        at = 0
        for packed, plain in sizes:
            assert len(zstandard.ZstdDecompressor().decompress(data[at : at + packed])) == plain
            at += packed
    one = read_records(index.where("page_id = 4")).first()
    assert one.payload.decode() == html[4]


def test_odd_tables(spark):
    pages = spark.createDataFrame([(None, "u", "x"), (None, "u", "x"), (3, None, "y"), (3, None, "y")], "page_id long, url string, html string")
    assert [r.record_type for r in read_records(write_archives(pages)).collect()] == ["response"] * 4
    assert read_records(write_archives(pages.limit(0))).count() == 0
    kept = read_records(write_archives(pages.unionByName(spark.createDataFrame([(4, None, "y")], pages.schema)), min_revisit=2))
    assert {r.record_type for r in kept.collect()} == {"response"}
