"""Tables read by name: always the newest rows, nothing deleted."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest

from corate.sources import published, stages


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_replacing_a_table(spark):
    root, name = tempfile.mkdtemp(prefix="corate-published-"), "published_whole"
    first = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, word string")
    published.replace_table(first, name, root)
    reader = spark.table(name)
    files = set(glob.glob(f"{root}/**", recursive=True))
    published.replace_table(spark.createDataFrame([(3, "c")], first.schema), name, root)
    assert rows_of(spark.sql(f"SELECT * FROM {name}")) == [(3, "c")]
    assert files < set(glob.glob(f"{root}/**", recursive=True))
    assert reader.count() in (1, 2)
    published.replace_table(first.limit(0), name, root)
    assert spark.table(name).count() == 0


def test_replacing_a_table_with_itself(spark):
    root, name = tempfile.mkdtemp(prefix="corate-published-"), "published_grown"
    published.replace_table(spark.range(3), name, root)
    for n in (6, 12):
        table = spark.table(name)
        assert published.replace_table(table.union(table), name, root).count() == n


def test_a_failed_write_leaves_the_table(spark):
    root, name = tempfile.mkdtemp(prefix="corate-published-"), "published_kept"
    published.replace_table(spark.range(3), name, root)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        published.replace_table(spark.range(5).selectExpr("id DIV (id - 4) AS id"), name, root)
    assert rows_of(spark.table(name)) == [(0,), (1,), (2,)]


def test_other_columns_and_managed_tables_are_refused(spark):
    root, name = tempfile.mkdtemp(prefix="corate-published-"), "published_typed"
    published.replace_table(spark.range(3), name, root)
    with pytest.raises(ValueError, match="has the columns"):
        published.replace_table(spark.range(3).withColumnRenamed("id", "other"), name, root)
    assert len(stages.child_folders(spark, root)) == 1


@pytest.mark.parametrize("values", [(dt.date(2024, 6, 30), dt.date(2024, 7, 1)), (1, 10), ("it's", "b c")])
def test_replacing_one_partition(spark, values):
    root = tempfile.mkdtemp(prefix="corate-published-")
    name = f"published_by_{type(values[0]).__name__}"
    for value, n in ((values[0], 2), (values[1], 3), (values[1], 1)):
        published.replace_partition(spark.range(n), name, root, "part", value)
    assert rows_of(spark.table(name)) == sorted([(0, values[0]), (1, values[0]), (0, values[1])])
