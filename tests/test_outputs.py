"""File layout of the clustered outputs: whole titles per file, order within files."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from corate.plans import outputs, similarity
from corate.sources import neighbor_text
from tests.conftest import sf_dir


def test_clustered_rows_keep_titles_whole_and_sorted(spark):
    folder = sf_dir("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="corate-out-"), "clustered")
    got = outputs.cluster_neighbors_by_title(spark, folder, path)
    rows = got.collect()
    assert len(rows) == similarity.similar_movies(spark, folder).count() > 0
    files = sorted(glob.glob(f"{path}/*.parquet"))
    assert 1 <= len(files) <= 10
    seen = {}
    for f in files:
        part = spark.read.parquet(f).collect()
        if not part:
            continue
        key = [(r.title_a.encode("utf-8"), -r.score, r.rank) for r in part]
        assert key == sorted(key)
        assert len({r.file_index for r in part}) == 1
        for r in part:
            assert seen.setdefault(r.title_a, f) == f


def test_text_files_keep_titles_whole_and_sorted(spark):
    folder = sf_dir("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="corate-out-"), "text")
    neighbor_text.write_neighbors(similarity.similar_movies(spark, folder), path)
    files = sorted(glob.glob(f"{path}/part-*"))
    assert 1 <= len(files) <= 10
    seen = {}
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = [line.rstrip("\n").split("\t") for line in fh]
        assert all(len(x) == 4 for x in lines)
        key = [(x[0].encode("utf-8"), -float(x[2])) for x in lines]
        assert key == sorted(key)
        for x in lines:
            assert seen.setdefault(x[0], f) == f
    assert sum(1 for _ in spark.read.text(path).collect()) == \
        similarity.similar_movies(spark, folder).count()
    assert spark.read.text(path).where(F.col("value").contains('"')).count() == \
        similarity.similar_movies(spark, folder).where(
            F.col("title_a").contains('"') | F.col("title_b").contains('"')).count()
