"""Web pages as WARC archives: written by Spark, read back in splits.

Writing: the page with the smallest id among those with equal payloads becomes a
``response`` record, the others ``revisit`` records that refer to it.  Records are
lines of a text file that end in CRLF, so Spark's own writer lays them out and
commits them on any file system.

Archives are compressed unless asked otherwise and hold a bounded number of
records each.

Reading: the magic line ``WARC/1.0`` splits the files into pieces; uncompressed
archives are also read by several tasks at once.  A payload may contain the magic
too, followed by any headers.  Each candidate record therefore states where its
successor must begin, and pointer jumping from the start of each file keeps only
what is reachable: in every round the reached records pass the mark on and all
pointers double their length, which takes as many rounds as the number of records
has binary digits.  A pointer counts only if it leads further on in the same
file, so no payload can make a chain turn back or run on for ever.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.session import fresh_work_dir, materialized

MAGIC = "WARC/1.0\r\n"
#: Pages with equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 4096
_DATE = "2024-01-01T00:00:00Z"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four of its letters."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _CONV32, _BASE32)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, html) with payload_bytes, payload_digest and refers_to, null for a response."""
    pages = pages.withColumn("html", F.coalesce("html", F.lit("")))
    pages = pages.withColumns({"payload_bytes": F.octet_length("html").cast("bigint"),
                               "payload_digest": payload_digest(F.col("html").cast("binary"))})
    first = (pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest", "payload_bytes")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (pages.join(first, ["payload_digest", "payload_bytes"], "left")
            .withColumn("refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))).drop("first_id"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    A null html is an empty payload and a null url leaves its field out; control
    characters and blanks in a url are percent-encoded.  Repeated rows give
    repeated responses; other columns are ignored, and an empty table gives
    archives without records.
    """
    rows = with_revisits(pages, min_bytes)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.regexp_replace(F.col("url"), "[\\x00-\\x1f\\x7f]", "%0A"), " ", "%20")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Date", F.lit(_DATE)), field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n"))
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n")
     .option("maxRecordsPerFile", records_per_file).option("compression", compression).text(path))


def _field(head: str, name: str) -> Column:
    return F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, i, chunk, head, size, payload_bytes, payload_digest) of what follows each magic.

    The last two already hold for a record whose payload has no magic inside.
    """
    rows = (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("i"), F.col("value").alias("chunk"))
            .withColumn("head", F.substring_index("chunk", "\r\n\r\n", 1))
            .withColumn("size", _field("head", "Content-Length").try_cast("bigint")))
    path = fresh_work_dir(spark, "archive-chunks")
    _with_payload(rows, "chunk").drop("payload").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _block(text: str) -> Column:
    """What the headers in ``head`` announce: ``size`` bytes of the text after them, or as many as there are."""
    return F.expr(f"CASE WHEN size >= 0 THEN substring(cast({text} AS binary), octet_length(head) + 5, "
                  f"cast(least(size, octet_length({text})) AS int)) END")


def _with_payload(rows: DataFrame, text: str) -> DataFrame:
    """Adds payload, payload_bytes and payload_digest; a revisit has only what its headers state."""
    rows = rows.withColumn("block_", _block(text))
    rows = rows.withColumn("http", F.substring_index(F.col("block_").cast("string"), "\r\n\r\n", 1))
    revisit = _field("head", "WARC-Type") == "revisit"
    rows = rows.withColumn("payload", F.when(~revisit, F.expr("substring(block_, octet_length(http) + 5)")))
    return rows.withColumns({
        "payload_bytes": F.when(revisit, _field("http", "Content-Length").try_cast("bigint"))
        .otherwise(F.octet_length("payload")).cast("bigint"),
        "payload_digest": F.when(revisit, F.regexp_replace(_field("head", "WARC-Payload-Digest"), "^sha1:", ""))
        .otherwise(payload_digest(F.col("payload")))}).drop("block_", "http")


def _candidates(chunks: DataFrame) -> DataFrame:
    """(file, block, i, at, next): each magic's byte offset and where its successor must begin.

    Offsets add up from the lengths of the chunks, first within a split, then over the splits of a file.
    ``next`` is null where the headers state no length or one that the file can't hold.
    """
    chunks = chunks.select("file", "block", "i", "size", F.octet_length("head").alias("head"),
                           (F.octet_length("chunk") + len(MAGIC)).cast("bigint").alias("long"))
    before = Window.partitionBy("file", "block").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    of_file = Window.partitionBy("file")
    blocks = chunks.groupBy("file", "block").agg(F.sum("long").alias("all")).withColumns({
        "base": F.coalesce(F.sum("all").over(of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "file_bytes": F.sum("all").over(of_file)})
    at = F.col("base") + F.coalesce(F.sum("long").over(before), F.lit(0)) - len(MAGIC)
    return (chunks.join(blocks.drop("all"), ["file", "block"]).withColumn("at", at).where("at >= 0")
            .select("file", "block", "i", "at", F.when(
                F.col("size").between(0, F.col("file_bytes")),
                F.col("at") + len(MAGIC) + F.col("head") + 4 + F.col("size") + 4).alias("next")))


def _reachable(links: DataFrame) -> DataFrame:
    """(file, at) of the records on the chain from each file's start, by pointer jumping over (file, at, next)."""
    records = links.select("file", "at")
    reached = records.where("at = 0")
    while True:
        onward = links.join(reached, ["file", "at"]).select("file", F.col("next").alias("at"))
        grown = materialized(reached.union(onward.join(records, ["file", "at"], "left_semi")).distinct(), "archive-reached")
        ahead = links.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        links = materialized(links.join(ahead, ["file", "next"]).select("file", "at", F.col("after").alias("next")),
                             "archive-links")
        reached = grown
        if links.isEmpty():
            return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, url, payload, payload_bytes, payload_digest) of each true record.

    A revisit has no payload of its own; its size and digest are those its
    headers state.  A response's are computed from what was read.  Text before
    the first magic or after a broken record is not reachable and left out.
    """
    chunks = _chunks(spark, path)
    found = materialized(_candidates(chunks), "archive-candidates")
    true = _reachable(found.where("next IS NOT NULL").select("file", "at", "next")).withColumn("true", F.lit(True))
    # A payload with the magic inside was split there: its pieces follow it up to the next true record.
    owner = F.last(F.when(F.col("true"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owned = found.join(true, ["file", "at"], "left").withColumn("owner", owner).where("owner IS NOT NULL")
    pieces = F.count(F.lit(1)).over(Window.partitionBy("file", "owner"))
    owned = materialized(owned.select("file", "block", "i", "at", "owner", pieces.alias("pieces")), "archive-records")
    key = ["file", "block", "i"]
    columns = ["head", F.col("chunk").alias("text"), "size", "payload_bytes", "payload_digest"]
    whole = _with_text(chunks.join(owned.where("pieces = 1").select(key), key).select(columns))
    split = owned.where("pieces > 1")
    if split.isEmpty():
        return whole
    joined = (chunks.join(split, key).groupBy("file", "owner").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "chunk"))), lambda p: p["chunk"]), MAGIC)
        .alias("text"), F.min_by("head", "at").alias("head"), F.min_by("size", "at").alias("size")))
    return whole.union(_with_text(_with_payload(joined, "text").select("head", "text", "size", "payload_bytes", "payload_digest")))


def _with_text(rows: DataFrame) -> DataFrame:
    """The result's columns; the payload is cut out of the text again only where it is asked for."""
    revisit = _field("head", "WARC-Type") == "revisit"
    cut = _block("text")
    http = F.octet_length(F.substring_index(cut.cast("string"), "\r\n\r\n", 1))
    return rows.select(
        _field("head", "WARC-Record-ID").alias("record_id"), _field("head", "WARC-Type").alias("record_type"),
        F.when(revisit, _field("head", "WARC-Refers-To")).alias("refers_to"),
        F.nullif(_field("head", "WARC-Target-URI"), F.lit("")).alias("url"),
        F.when(~revisit, F.substring(cut, http + 5, F.octet_length(cut))).alias("payload"), "payload_bytes", "payload_digest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and list what is read back."""
    path = fresh_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), path)
    page = F.regexp_extract(F.col("record_id"), "page:(-?[0-9]+)", 1).cast("bigint")
    refers = F.regexp_extract(F.col("refers_to"), "page:(-?[0-9]+)", 1).cast("bigint")
    return read_archives(spark, path).select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             refers.alias("refers_to"))
