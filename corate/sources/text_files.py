"""Rating and catalog files opened by path, as the line tables that the parsers take.

A path may name one file, a folder of part files (read in name order) or a
pattern.  Lines end at LF, CR or CRLF.  Files are read in parallel by splits;
``line_no`` is therefore not a count but a place, (file, start of the split, row
in it), which orders lines as they stand in the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.sources import catalog_lines, rating_lines


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("row"))


def read_rating_lines(spark: SparkSession, path: str, layout: str = rating_lines.COLON_LAYOUT) -> DataFrame:
    """(file_name, line_no, line) of rating files in one layout, whatever their names.

    ``file_name`` ends as that layout's files do, since parsers choose the delimiter by it.
    """
    name = F.concat(F.col("_metadata.file_name"), F.lit(rating_lines.LAYOUT_SUFFIX[layout]))
    return spark.read.text(path).select(name.alias("file_name"), _place().alias("line_no"), F.col("value").alias("line"))


def read_catalog_lines(spark: SparkSession, path: str, layout: str = "colon") -> DataFrame:
    """(file_name, line_no, line) of a catalog, its bytes unchanged, under the layout's usual file name."""
    return spark.read.text(path).select(F.lit(catalog_lines.LAYOUT_FILES[layout]).alias("file_name"),
                                        _place().alias("line_no"), F.col("value").cast("binary").alias("line"))
