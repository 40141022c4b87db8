"""Raw catalog dumps: Latin-1 bytes, one row per physical line.

``movies.dat`` lines are ``id::title::genres``; ``u.item`` lines are
``id|title|date||url|flags...``.  A line is used when it has at least two
fields (trailing empty fields do not count) and its first field, blanks
trimmed, is a 64-bit integer.  The title is the second field exactly as
decoded: no trimming, and an empty title stays empty.  For an id on several
used lines of a file, the line with the highest line number wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions import parsing

COLON_FILE = "movies.dat"
PIPE_FILE = "u.item"
LAYOUT_FILES = {"colon": COLON_FILE, "pipe": PIPE_FILE}


def _pattern(file_name: Column) -> Column:
    return F.when(file_name.endswith(".dat"), F.lit(parsing.COLON)).otherwise(F.lit(parsing.PIPE))


def used_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, movie_id, title) of every usable catalog line."""
    fields = parsing.split_fields(parsing.decode_latin1(F.col("line")), _pattern(F.col("file_name")))
    parsed = lines.select(
        "file_name", "line_no",
        F.size(fields).alias("_n"),
        parsing.parse_long(parsing.field(fields, 1)).alias("movie_id"),
        parsing.field(fields, 2).alias("title"),
    )
    return (parsed.where((F.col("_n") >= 2) & F.col("movie_id").isNotNull())
            .select("file_name", "line_no", "movie_id", "title"))


def catalog_ingest(lines: DataFrame) -> DataFrame:
    """(file_name, movie_id, title, line_no): the current title per id and file."""
    return (used_lines(lines)
            .groupBy("file_name", "movie_id")
            .agg(F.max_by("title", "line_no").alias("title"),
                 F.max("line_no").alias("line_no")))


def read_catalog(lines: DataFrame, layout: str = "colon") -> DataFrame:
    """(movie_id, title) from one catalog file, one row per id."""
    chosen = lines.where(F.col("file_name") == LAYOUT_FILES[layout])
    return catalog_ingest(chosen).select("movie_id", "title")


def repeated_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more usable lines of a file, with the winning line.

    other_titles lists the losing lines' titles in line order; the list is
    bounded by the number of lines one id has in one dump.
    """
    entries = F.array_sort(F.collect_list(F.struct("line_no", "title")))
    grouped = (used_lines(lines).groupBy("file_name", "movie_id")
               .agg(F.count(F.lit(1)).alias("n_lines"), entries.alias("_lines"))
               .where(F.col("n_lines") >= 2))
    return grouped.select(
        "file_name", "movie_id", "n_lines",
        F.element_at("_lines", -1)["line_no"].alias("winning_line_no"),
        F.element_at("_lines", -1)["title"].alias("winning_title"),
        F.transform(F.slice("_lines", 1, F.col("n_lines").cast("int") - 1),
                    lambda e: e["title"]).alias("other_titles"),
    )
