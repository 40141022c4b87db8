"""Tab-separated neighbor text, clustered by anchor title.

Each output line is ``title_a TAB title_b TAB score TAB co_count`` with the
score printed with exactly four decimals, no header and no quoting.  A tab
inside a title is written as one space so every line keeps four fields.  All
lines of one anchor title go to one file (at most ``num_files`` files), sorted
within the file by title bytes, then score descending, then rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.scoring import fixed_point

NUM_FILES = 10


def cluster_by_anchor(neighbors: DataFrame, num_files: int = NUM_FILES) -> DataFrame:
    """Hash-partition by title_a into ``num_files`` partitions, sorted within each.

    Adds ``file_index``, the partition (and so the output file) of each row.
    """
    return (neighbors.repartition(num_files, "title_a")
            .sortWithinPartitions(F.col("title_a"), F.col("score").desc(), F.col("rank"))
            .withColumn("file_index", F.spark_partition_id()))


def neighbor_lines(neighbors: DataFrame) -> DataFrame:
    """One ``line`` per neighbor row in the four-field text layout."""
    def clean(c: str):
        return F.regexp_replace(F.col(c), "\t", " ")
    return neighbors.select(F.concat_ws("\t", clean("title_a"), clean("title_b"),
                                        fixed_point(F.col("score")),
                                        F.col("co_count").cast("string")).alias("line"))


def write_neighbors(neighbors: DataFrame, path: str, num_files: int = NUM_FILES,
                    mode: str = "errorifexists") -> None:
    """Write the clustered text files.  By default an existing folder is refused."""
    clustered = cluster_by_anchor(neighbors, num_files)
    neighbor_lines(clustered).write.mode(mode).text(path)


def write_clustered_table(neighbors: DataFrame, path: str, num_files: int = NUM_FILES) -> None:
    """Write the clustered rows (with file_index) as Parquet, one file per partition."""
    cluster_by_anchor(neighbors, num_files).write.mode("errorifexists").parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines, read back from the text files."""
    return spark.read.text(path).select(F.col("value").alias("line"))
