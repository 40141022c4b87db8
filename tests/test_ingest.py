"""Ingesting raw rating lines: every line lands in one of two tables and is counted."""

from __future__ import annotations

import tempfile

from corate.plans import ingest

LINES = "file_name string, line_no bigint, line string"


def test_every_line_is_accepted_or_rejected_once(spark):
    """The lines are made up, some of them deliberately broken."""
    texts = ["1::2::3.5::100", "1::2::3.5::100", "x::2::3", "1::3", "", "4::5::NaN", "4::5::four"]
    lines = spark.createDataFrame([("a.dat", i, t) for i, t in enumerate(texts)], LINES).repartition(3)
    got = ingest.ingest_ratings(lines, tempfile.mkdtemp(prefix="corate-ingest-") + "/t")
    assert (got.lines, got.accepted, got.rejected) == (7, 3, 4)
    assert sorted(r.line_no for r in got.ratings.collect()) == [0, 1, 5]
    assert sorted((r.line_no, r.line, r.reason) for r in got.quarantine.collect()) == [
        (2, "x::2::3", "bad_id"), (3, "1::3", "short"), (4, "", "short"), (6, "4::5::four", "bad_rating")]


def test_no_lines(spark):
    got = ingest.ingest_ratings(spark.createDataFrame([], LINES), tempfile.mkdtemp(prefix="corate-ingest-") + "/t")
    assert (got.lines, got.ratings.count(), got.quarantine.count()) == (0, 0, 0)
