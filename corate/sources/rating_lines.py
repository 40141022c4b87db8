"""Raw rating dumps: one row per physical line of a delimited file.

Two layouts exist: ``user::movie::rating::epoch`` in ``*.dat`` files and the
same fields tab-separated in ``*.data`` files.  Every line gets a verdict, the
first test that fails:

* ``short``      -- under 3 fields (trailing empty fields do not count; blank
  lines are short);
* ``bad_id``     -- user or movie id, blanks trimmed, is not a 64-bit integer
  (header lines land here);
* ``bad_rating`` -- the third field, trimmed, is not a number (``NaN`` is);
* ``kept``       -- otherwise.  The fourth field, if an integer, is the epoch
  second the rating was made.

All parsing is column expressions, so a dump of any size is read in parallel
by file splits and no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions import parsing

COLON_LAYOUT = "colon"
TAB_LAYOUT = "tab"
LAYOUT_SUFFIX = {COLON_LAYOUT: ".dat", TAB_LAYOUT: ".data"}

SHORT, BAD_ID, BAD_RATING, KEPT = "short", "bad_id", "bad_rating", "kept"

# Whole seconds a timestamp can hold (years 1 to 9999).
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def layout_filter(layout: str) -> Column:
    """Lines that belong to files of one layout."""
    return F.col("file_name").endswith(LAYOUT_SUFFIX[layout])


def _epoch_to_timestamp(seconds: Column) -> Column:
    in_range = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    return F.when(in_range, F.timestamp_seconds(seconds))


def classify(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and a verdict to every line.

    Adds n_fields, user_id, movie_id, rating, rated_at and verdict; the
    delimiter follows the file name (``*.dat`` colon, anything else tab).
    """
    fields = parsing.split_fields(F.col("line"), parsing.delimiter_for(F.col("file_name")))
    parsed = lines.select(
        "*",
        F.size(fields).alias("n_fields"),
        parsing.parse_long(parsing.field(fields, 1)).alias("user_id"),
        parsing.parse_long(parsing.field(fields, 2)).alias("movie_id"),
        parsing.parse_rating(parsing.field(fields, 3)).alias("rating"),
        _epoch_to_timestamp(parsing.parse_long(parsing.field(fields, 4))).alias("rated_at"),
    )
    verdict = (F.when(F.col("n_fields") < 3, F.lit(SHORT))
               .when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit(BAD_ID))
               .when(F.col("rating").isNull(), F.lit(BAD_RATING))
               .otherwise(F.lit(KEPT)))
    return parsed.withColumn("verdict", verdict)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, n_fields, verdict) for every line of both layouts."""
    return classify(lines).select("file_name", "line_no", "n_fields", "verdict")


def read_ratings(lines: DataFrame, layout: str = COLON_LAYOUT, on_bad_id: str = "drop") -> DataFrame:
    """Typed (user_id, movie_id, rating) rows from the files of one layout.

    Short lines and unusable ratings are skipped.  A non-integer id drops its
    line with ``on_bad_id="drop"``; with ``"error"`` the read fails instead.
    """
    if on_bad_id not in ("drop", "error"):
        raise ValueError("on_bad_id must be 'drop' or 'error'")
    parsed = classify(lines.where(layout_filter(layout)))
    if on_bad_id == "error":
        keep = (F.when(F.col("verdict") == SHORT, F.lit(False))
                .when(F.col("verdict") == BAD_ID,
                      F.raise_error(F.concat(F.lit("bad id in "), F.col("file_name"),
                                             F.lit(" line "), F.col("line_no").cast("string"),
                                             F.lit(": "), F.col("line"))))
                .otherwise(F.col("verdict") == KEPT))
    else:
        keep = F.col("verdict") == KEPT
    return parsed.where(keep).select("user_id", "movie_id", "rating")


def with_outcome(lines: DataFrame) -> DataFrame:
    """Every line once: its typed fields if ``accepted``, else the line itself and the reason."""
    parsed = classify(lines).withColumn("accepted", F.col("verdict") == KEPT)
    typed = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("user_id", "movie_id", "rating", "rated_at")]
    raw = [F.when(~F.col("accepted"), F.col(c)).alias(name) for c, name in (("line", "line"), ("verdict", "reason"))]
    return parsed.select("file_name", "line_no", *typed, *raw, "accepted")


def accepted_and_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split all lines into accepted typed rows and rejected lines with a reason."""
    parsed = classify(lines)
    accepted = (parsed.where(F.col("verdict") == KEPT)
                .select("file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"))
    rejected = (parsed.where(F.col("verdict") != KEPT)
                .select("file_name", "line_no", "line", F.col("verdict").alias("reason")))
    return accepted, rejected


def reject_report(lines: DataFrame) -> DataFrame:
    """Per (file_name, verdict) of rejected lines: count, first line_no, file total.

    One aggregation per file and verdict (partial aggregation keeps the
    shuffle to a handful of rows per file), then per-file totals are summed
    from the same small result rather than rescanning the lines.
    """
    counts = (classify_rating_lines(lines)
              .groupBy("file_name", "verdict")
              .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))
    totals = counts.groupBy("file_name").agg(F.sum("lines").alias("total_lines"))
    return (counts.where(F.col("verdict") != KEPT)
            .join(totals, "file_name")
            .select("file_name", "verdict", "lines", "first_line_no",
                    F.col("total_lines").cast("bigint").alias("total_lines")))
