"""Web archives (WARC 1.1) written and read by Spark.

Records are found by boundary chains.  A file is cut at every occurrence of
the version line, so many tasks can read it.  Each piece may be a record, and
then its header says where the next one starts.  Only what the start of the
file reaches over these links is a record; a version line in a payload is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.llm.frames import written
from geoevents.session import fresh_dir

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *BASE32)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row (page_id, url, html) into ``folder``, one archive per task.

    Of pages with equal payloads, that with the largest id is written in
    full and the others as revisits of it.  Rows that tie for the largest
    id are all written in full.  A null html is an empty payload, a null
    url an empty one, and a null id counts as the smallest.
    """
    rows = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id").alias("order"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", sha1_base32(F.col("html")))
    copied = written(rows.groupBy("digest").agg(F.count("*").alias("n"), F.max("order").alias("kept"))
                     .where("n > 1").select("digest", "kept"), "copied-payloads")
    rows = rows.join(copied, "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("order").isNull() | (F.col("order") < F.col("kept")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("kept").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK))
    # The writer ends each row with the last line feed of its record.
    rows.select(F.concat(head, block, F.lit("\r\n\r")).alias("value")).write.text(folder)


def header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:\s*<?([^\r\n>]*)", 1)


def scan(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between the version lines of the archives, numbered in order within each split."""
    return spark.read.option("lineSep", VERSION).text(folder).select(
        F.col("value").cast("binary").alias("value"), F.unhex(F.sha1("value")).alias("mark"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))


def measures(record: Column) -> dict[str, Column]:
    """Headers of a record without its version line, HTTP headers, and size and digest of the payload."""
    head = F.substring_index(record.cast("string"), BREAK, 1)
    start = F.octet_length(head) + len(BREAK)
    block = F.substring(record, start + 1, F.octet_length(record) - start - len(BREAK))
    http = F.substring_index(block.cast("string"), BREAK, 1)
    payload = F.substring(block, F.octet_length(http) + len(BREAK) + 1, F.octet_length(block))
    return {"head": head, "http": http, "bytes": F.octet_length(payload).cast("long"),
            "digest": sha1_base32(payload)}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: file, at, type, id, refers_to, payload_bytes and payload_digest.

    Size and digest of a response come from its payload, those of a revisit
    from its headers.  A file that does not start with a record gives no
    rows, and what follows a broken record is not read.
    """
    declared = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length:\s*(\d{1,18})", 1).try_cast("long")
    parts = written(
        scan(spark, folder).select("file", "split", "row", "mark", (F.octet_length("value") + len(VERSION)).alias("size"),
                                   *[c.alias(n) for n, c in measures(F.col("value")).items()])
        .withColumn("whole", F.octet_length("head") + declared + 2 * len(BREAK) + len(VERSION)), "archive-pieces")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = parts.groupBy("file", "split").agg(F.sum("size").alias("n")).select(
        "file", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "split").orderBy("row")
    places = written(
        parts.select("file", "split", "row", "size", "whole").join(splits, ["file", "split"])
        .withColumn("at", F.col("base") + F.sum("size").over(within) - F.col("size") - len(VERSION))
        .withColumn("next", F.col("at") + F.col("whole"))
        .select("file", "split", "row", "at", "next", (F.col("whole") == F.col("size")).alias("single")), "places")
    found = written(reachable(places), "archive-records")
    # Few or none: written apart, so that the join below need not shuffle whole records.
    cut = written(found.where("not record or not coalesce(single, false)").join(parts.select("row", "mark"), "row"), "cut-records")
    records = parts.join(found.where("record and single").select("row", "at"), "row").unionByName(
        rejoined(scan(spark, folder), cut), allowMissingColumns=True)
    return records.select(*record_columns())


def reachable(places: DataFrame) -> DataFrame:
    """Add ``record``: whether the start of the file reaches the piece.

    A stretch is a run of pieces each of which names the next one.  Links
    from elsewhere start a new stretch where they arrive, so a stretch is
    reached as a whole or not at all.  Reaching doubles its stride each time.
    """
    order = Window.partitionBy("file", "split").orderBy("at")
    named = places.withColumn("follows", F.lag("next").over(order) == F.col("at")).withColumn(
        "near", F.lead("at").over(order) == F.col("next"))
    arrive = named.where("next is not null and not coalesce(near, false)").select(
        "file", F.col("next").alias("at"), F.lit(True).alias("entered")).distinct()
    head = F.when(F.col("entered").isNotNull() | ~F.coalesce("follows", F.lit(False)), F.col("at"))
    placed = written(named.join(arrive, ["file", "at"], "left")
                     .withColumn("head", F.last(head, ignorenulls=True).over(order)), "stretches")
    heads = written(placed.groupBy("file", "head").agg(F.max_by("next", "at").alias("next"))
                    .withColumnRenamed("head", "at"), "stretch-heads")
    reached, jumps, n = heads.where("at = 0").select("file", "at"), heads.where("next > at"), -1
    while n != (n := reached.count()):
        step = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = written(reached.unionByName(step.join(heads, ["file", "at"], "left_semi")).distinct(), "reached")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("to"))
        jumps = written(jumps.join(further, ["file", "next"]).select("file", "at", F.col("to").alias("next")), "jumps")
    return placed.join(reached.select("file", F.col("at").alias("head"), F.lit(True).alias("record")),
                       ["file", "head"], "left").select(
        "file", "split", "row", "at", "next", "single", F.coalesce("record", F.lit(False)).alias("record"))


def rejoined(scanned: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds version lines, put together from their pieces.

    Pieces are found again by their content: where a new scan splits the
    files, and so numbers its rows, may differ from the first.
    """
    order = Window.partitionBy("file").orderBy("at")
    owner = F.last(F.when(F.col("record"), F.struct("at", "next")), ignorenulls=True).over(order)
    cut = (cut.withColumn("owner", owner).where("at >= owner.at and at < owner.next")
           .select("file", "mark", "at", F.col("owner.at").alias("owner")))
    values = (scanned.select("mark", "value").join(cut.select("mark").distinct(), "mark")
              .groupBy("mark").agg(F.first("value").alias("value")))
    whole = (cut.join(values, "mark").groupBy("file", "owner")
             .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts")))
    record = F.array_join(F.transform("parts", lambda p: p["value"].cast("string")), VERSION).cast("binary")
    return whole.select("file", F.col("owner").alias("at"), record.alias("record")).select(
        "file", "at", *[c.alias(n) for n, c in measures(F.col("record")).items()])


def record_columns() -> list[Column]:
    revisit = header("WARC-Type") == "revisit"
    length = F.regexp_extract("http", r"(?i)\r\nContent-Length:\s*(\d{1,18})", 1).try_cast("long")
    return [F.col("file"), F.col("at"), header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("id"),
            F.when(revisit, header("WARC-Refers-To")).alias("refers_to"),
            F.when(revisit, length).otherwise(F.col("bytes")).alias("payload_bytes"),
            F.when(revisit, F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", ""))
            .otherwise(F.col("digest")).alias("payload_digest")]


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages as archives in the shared working folder and read the records back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
