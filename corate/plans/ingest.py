"""Ingest queries over the raw dumps: typed reads, verdicts, quarantine, catalog."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corate.session import fresh_work_dir
from corate.sources import catalog_lines, rating_lines, stages, tables


def read_ratings_colon(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings from the ``::`` files, unusable lines skipped."""
    return rating_lines.read_ratings(tables.rating_lines(spark, folder), rating_lines.COLON_LAYOUT)


def read_ratings_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings from the tab-separated files, same rules."""
    return rating_lines.read_ratings(tables.rating_lines(spark, folder), rating_lines.TAB_LAYOUT)


def read_catalog_colon(spark: SparkSession, folder: str) -> DataFrame:
    """One title per movie id from ``movies.dat``, the last line winning."""
    return catalog_lines.read_catalog(tables.movie_lines(spark, folder), "colon")


def read_catalog_pipe(spark: SparkSession, folder: str) -> DataFrame:
    """One title per movie id from ``u.item``, the last line winning."""
    return catalog_lines.read_catalog(tables.movie_lines(spark, folder), "pipe")


def classify_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every raw rating line: kept, short, bad_id or bad_rating."""
    return rating_lines.classify_rating_lines(tables.rating_lines(spark, folder))


def rating_line_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rating lines per file and reason, with the file's total."""
    return rating_lines.reject_report(tables.rating_lines(spark, folder))


def catalog_repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids on several usable lines of one file, with the winning line."""
    return catalog_lines.repeated_ids(tables.movie_lines(spark, folder))


class IngestedRatings(NamedTuple):
    """The typed table, the quarantine, and how many lines came in, were accepted and were rejected."""

    ratings: DataFrame
    quarantine: DataFrame
    lines: int
    accepted: int
    rejected: int


def ingest_ratings(lines: DataFrame, root: str) -> IngestedRatings:
    """Store accepted lines as a typed table and rejected ones in a quarantine.

    Lines are parsed once and written once, to one folder per outcome, and are
    counted on the way.  Together both tables, read back from storage, hold every
    input line once.
    """
    spark, seen, written = lines.sparkSession, Observation("lines"), Observation("outcomes")
    parsed = rating_lines.with_outcome(lines.observe(seen, F.count(F.lit(1)).alias("lines"))).observe(
        written, F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    stages.write_stage(parsed, root, ["accepted"])
    stored = spark.read.schema(parsed.schema).parquet(root)
    return IngestedRatings(
        stored.where("accepted").select("file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"),
        stored.where("NOT accepted").select("file_name", "line_no", "line", "reason"), **seen.get, **written.get)


def ratings_ingest_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ratings table of both layouts; rejected lines go to a quarantine."""
    return ingest_ratings(tables.rating_lines(spark, folder), fresh_work_dir(spark, "ingest")).ratings


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed catalog of both files (current title per id and file), stored and read back."""
    root = fresh_work_dir(spark, "catalog")
    stages.write_stage(catalog_lines.catalog_ingest(tables.movie_lines(spark, folder)), root)
    return stages.read_stage(spark, root)


# Reference SQL (DuckDB dialect).  Fields are split literally, trailing empty
# fields dropped, ids and ratings typed after trimming blanks.

_RATING_FIELDS_SQL = """
WITH raw AS (
  SELECT file_name, line_no, line,
         string_split(line, CASE WHEN suffix(file_name, '.dat') THEN '::' ELSE chr(9) END) AS parts
  FROM rating_lines),
cut AS (
  SELECT *, len(parts) - coalesce(list_position(
             list_transform(list_reverse(parts), lambda x: x <> ''), true) - 1, len(parts)) AS n
  FROM raw),
f AS (
  SELECT file_name, line_no, line, CAST(n AS INTEGER) AS n_fields,
         trim(CASE WHEN n >= 1 THEN parts[1] END, ' ' || chr(9) || chr(13) || chr(10)) AS f1,
         trim(CASE WHEN n >= 2 THEN parts[2] END, ' ' || chr(9) || chr(13) || chr(10)) AS f2,
         trim(CASE WHEN n >= 3 THEN parts[3] END, ' ' || chr(9) || chr(13) || chr(10)) AS f3,
         trim(CASE WHEN n >= 4 THEN parts[4] END, ' ' || chr(9) || chr(13) || chr(10)) AS f4
  FROM cut),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(f3, '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)')
         THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(TRY_CAST(f4 AS BIGINT) * 1000000) END AS rated_at
  FROM f),
v AS (
  SELECT *, CASE WHEN n_fields < 3 THEN 'short'
                 WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                 WHEN rating IS NULL THEN 'bad_rating' ELSE 'kept' END AS verdict
  FROM typed)
"""

CLASSIFY_RATING_LINES_SQL = _RATING_FIELDS_SQL + "SELECT file_name, line_no, n_fields, verdict FROM v"

READ_RATINGS_COLON_SQL = _RATING_FIELDS_SQL + """
SELECT user_id, movie_id, rating FROM v WHERE verdict = 'kept' AND suffix(file_name, '.dat')"""

READ_RATINGS_TAB_SQL = _RATING_FIELDS_SQL + """
SELECT user_id, movie_id, rating FROM v WHERE verdict = 'kept' AND suffix(file_name, '.data')"""

RATINGS_INGEST_WITH_QUARANTINE_SQL = _RATING_FIELDS_SQL + """
SELECT file_name, line_no, user_id, movie_id, rating, rated_at FROM v WHERE verdict = 'kept'"""

RATING_LINE_REJECT_REPORT_SQL = _RATING_FIELDS_SQL + """,
c AS (SELECT file_name, verdict, count(*) AS lines, min(line_no) AS first_line_no FROM v GROUP BY 1, 2),
t AS (SELECT file_name, count(*) AS total_lines FROM v GROUP BY 1)
SELECT c.file_name, c.verdict, c.lines, c.first_line_no, t.total_lines
FROM c JOIN t USING (file_name) WHERE c.verdict <> 'kept'"""

_CATALOG_FIELDS_SQL = """
WITH raw AS (
  SELECT file_name, line_no,
         string_split(decode_latin1, CASE WHEN suffix(file_name, '.dat') THEN '::' ELSE '|' END) AS parts
  FROM (SELECT *, array_to_string(list_transform(range(0, octet_length(line)),
                    lambda i: chr(CAST(('0x' || substr(hex(line), 2 * i + 1, 2)) AS INTEGER))), '')
                    AS decode_latin1
        FROM movie_lines)),
cut AS (
  SELECT *, len(parts) - coalesce(list_position(
             list_transform(list_reverse(parts), lambda x: x <> ''), true) - 1, len(parts)) AS n
  FROM raw),
used AS (
  SELECT file_name, line_no,
         TRY_CAST(trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS movie_id,
         parts[2] AS title
  FROM cut
  WHERE n >= 2 AND regexp_full_match(trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+'))
"""

CATALOG_INGEST_SQL = _CATALOG_FIELDS_SQL + """
SELECT file_name, movie_id, arg_max(title, line_no) AS title, max(line_no) AS line_no
FROM used GROUP BY 1, 2"""

READ_CATALOG_COLON_SQL = _CATALOG_FIELDS_SQL + """
SELECT movie_id, arg_max(title, line_no) AS title FROM used WHERE file_name = 'movies.dat' GROUP BY 1"""

READ_CATALOG_PIPE_SQL = _CATALOG_FIELDS_SQL + """
SELECT movie_id, arg_max(title, line_no) AS title FROM used WHERE file_name = 'u.item' GROUP BY 1"""

CATALOG_REPEATED_IDS_SQL = _CATALOG_FIELDS_SQL + """
SELECT file_name, movie_id, count(*) AS n_lines, max(line_no) AS winning_line_no,
       arg_max(title, line_no) AS winning_title,
       list_slice(list(title ORDER BY line_no), 1, count(*) - 1) AS other_titles
FROM used GROUP BY 1, 2 HAVING count(*) >= 2"""
