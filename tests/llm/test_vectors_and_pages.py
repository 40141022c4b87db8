"""Exact vector search and WARC archives on small, invented rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from corate.llm import archives, nearest
from corate.session import fresh_work_dir


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 5 + [float("nan")]), (902, [1.0] * 5 + [None]), (903, []), (None, [1.0] * 6)]
    table = nearest.whole_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, v array<double>"), "vec_id", "v")
    got = nearest.top_products(table, table.where("id % 50 = 0")).collect()
    want = []
    for i, v in rows[::50]:
        scores = sorted((-int(256 * 256 * np.dot(v, w)), j) for j, w in rows if j != i)
        want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == want


def test_top_products_in_several_blocks(spark, monkeypatch):
    """Vectors of two lengths, two ids that repeat and a column of the result's name."""
    monkeypatch.setattr(nearest, "BLOCK", 7)
    rng = np.random.default_rng(3)
    rows = [(i % 118, [float(x) for x in rng.integers(-9, 10, 4 if i % 3 else 5)], "x") for i in range(120)]
    source = spark.createDataFrame(rows, "vec_id bigint, v array<double>, score string")
    table = nearest.whole_vectors(source, "vec_id", "v", scale=1)
    got = nearest.top_products(table, table.where("id % 2 = 0"), k=3).collect()
    want = []
    for length in (4, 5):
        for i in {i for i, v, _ in rows if len(v) == length and i % 2 == 0}:
            scores = sorted((-int(np.dot(v, w)), j) for q, v, _ in rows for j, w, _ in rows
                            if q == i and j != i and len(v) == len(w) == length)
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:3])]
    assert sorted(map(tuple, got)) == sorted(want)
    assert nearest.top_products(table.limit(0), table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    """The third page holds made-up records, to look like an archive inside a payload."""
    fake = "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nContent-Length: 9\r\n\r\n"
    pages = {1: "x", 2: None, 3: fake, 4: "", 5: "x", 6: "WARC/1.0\r\n", 7: "é\r\n", 8: "x" * 200_000}
    table = spark.createDataFrame([(i, "http://a b\n", h) for i, h in pages.items()], "page_id bigint, url string, html string")
    path = fresh_work_dir(spark, "test-archives")
    archives.write_archives(table, path, records_per_file=3)
    rows = {int(r.record_id[10:-1]): r for r in archives.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {4: "<urn:page:2>", 5: "<urn:page:1>"}
    assert {i: bytes(r.payload).decode() for i, r in rows.items() if r.payload is not None} == {
        i: h or "" for i, h in pages.items() if i not in (4, 5)}
    assert all(r.payload_bytes == len((pages[i] or "").encode()) for i, r in rows.items())


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_no_payload_misleads_the_reader(spark, compression):
    """The pages hold made-up record headers that point back, beyond the file or beyond any number."""
    magic = "WARC/1.0\r\n"
    sizes = (-37, -1, 0, 5, 3_000_000_000, 9_223_372_036_854_775_807, 99_999_999_999_999_999_999)
    pages = [f"{before}{magic}Content-Length: {n}\r\n\r\n{after}" for n in sizes for before in ("", "x") for after in ("", "é" * 40)]
    pages += [magic * 50, f"{magic}Content-Length: 7", None, "", "same", "same"]
    table = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)],
                                  "page_id bigint, url string, html string, payload string")
    path = fresh_work_dir(spark, "test-archives")
    archives.write_archives(table.coalesce(1), path, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        rows = archives.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    digests = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for h in pages]
    assert sorted((int(r.record_id[10:-1]), r.payload_bytes, r.payload_digest) for r in rows) == [
        (i, len((h or "").encode()), digests[i]) for i, h in enumerate(pages)]
    assert all(bytes(r.payload).decode() == (pages[int(r.record_id[10:-1])] or "") for r in rows if r.payload is not None)


def test_archives_of_an_empty_table(spark):
    path = fresh_work_dir(spark, "test-archives")
    archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0
