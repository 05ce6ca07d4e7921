"""Writing web pages as WARC archives, and reading archives back.

Reading splits archives at the text that opens a record. A payload may hold that
text too, so each piece is only a candidate: its header says where the record
after it begins. From the first record of an archive, the chain of these
successors passes through the true records alone. Where a successor is the next
candidate, as nearly always, neighbours form a run; pointers then jump over runs,
doubling their reach each time, until every run that the chain enters is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tables import broadcast_if_small
from kiln.session import output_dir
from kiln.sources.parquet_io import materialize
from kiln.sources.tables import read_table

OPENING = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

# Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100


def _field(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) under ``path``.

    Of rows with equal payloads of ``LEAST_SHARED_BYTES`` or more, that with the
    smallest page_id is a response; the others are revisits, which refer to it
    and carry no payload. A null html counts as empty. Rows that repeat the
    smallest page_id, and rows without page_id, are responses. ``date`` is the
    capture time to note. Each archive holds one partition of ``pages``."""
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                         F.octet_length(payload).alias("bytes"))
    large = pages.where(F.col("bytes") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisits = materialize(spark, large.join(first, "digest").where("page_id != first").select("page_id", "digest", "first").distinct(), "revisits")
    pages = pages.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("html")))
    record = F.concat(
        F.lit(OPENING),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _page_urn(F.col("page_id"))),
        _field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}+", " ")),
        _field("WARC-Date", date),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _page_urn(F.col("first"))), _field("WARC-Profile", SAME_PAYLOAD))).otherwise(F.lit("")),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    pages.select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(path)  # a blank line ends each record


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between openings, by archive, and its order there."""
    return (spark.read.option("lineSep", OPENING).text(path)
            .select("value", F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place")))


def _after_blank_line(text: Column) -> Column:
    """Bytes up to and with the first blank line."""
    return F.octet_length(F.substring_index(text, BLANK_LINE, 1)) + len(BLANK_LINE)


def _payload(text: Column, length: Column) -> Column:
    """The payload in the text after an opening: what follows the header and the
    HTTP head inside the record's block of ``length`` bytes."""
    start = _after_blank_line(text)
    block = F.substring(text.cast("binary"), start + 1, length)
    return F.when(length == 0, F.lit(b"")).otherwise(F.substring(block, _after_blank_line(block.cast("string")) + 1, length))


def _reached_runs(spark: SparkSession, index: DataFrame) -> DataFrame:
    """(archive, run, entry) of each run that the chain from the archive's start
    enters, and where. ``index`` has a row for each candidate."""
    reached = index.where("start = 0").select("archive", "run", F.col("start").alias("entry"))
    ends = index.where("breaks").select("archive", F.col("run").alias("from"), F.col("next").alias("start"))
    jumps = materialize(spark, ends.join(index, ["archive", "start"]).select("archive", "from", F.col("run").alias("to"), F.col("start").alias("at")), "jumps")
    while jumps.limit(1).count():
        # Pointers that lead on from where others arrive: each round doubles their reach.
        step = reached.withColumnRenamed("run", "from").join(jumps, ["archive", "from"]).select("archive", F.col("to").alias("run"), F.col("at").alias("entry"))
        reached = materialize(spark, reached.union(step).distinct(), "reached")
        onward = jumps.select("archive", F.col("from").alias("to"), F.col("to").alias("_to"), F.col("at").alias("_at"))
        jumps = materialize(spark, jumps.join(onward, ["archive", "to"]).select("archive", "from", F.col("_to").alias("to"), F.col("_at").alias("at")), "jumps")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The true records of all archives under ``path``: page_id, url, record_type,
    refers_to, payload_bytes and payload_digest.

    For responses the last two describe the payload that was read; revisits have
    none and give what their header says. A record whose header is damaged ends
    its archive. One task sorts the index of an archive (some 200 bytes a record)."""
    text = F.col("value")
    header = F.substring_index(text, BLANK_LINE, 1)
    value = lambda name, pattern="([^\r\n]*)": F.nullif(F.regexp_extract(header, f"(?im)^{name}: *{pattern}", 1), F.lit(""))
    length = value("Content-Length", r"(\d+)").try_cast("long")
    whole = F.octet_length(text) >= _after_blank_line(text) + length
    payload = F.when(whole, _payload(text, length.cast("int")))
    in_file = Window.partitionBy("archive").orderBy("block", "place")
    index = (_pieces(spark, path)
             .select("archive", "block", "place", F.octet_length(text).alias("bytes"), length.alias("length"), _after_blank_line(text).alias("head"),
                     value("WARC-Type").alias("record_type"), value("WARC-Target-URI").alias("url"),
                     value("WARC-Record-ID", "<urn:page:([0-9-]*)>").try_cast("long").alias("page_id"),
                     value("WARC-Refers-To", "<urn:page:([0-9-]*)>").try_cast("long").alias("refers_to"),
                     value("WARC-Payload-Digest", "sha256:([0-9a-f]*)").alias("noted_digest"),
                     value("WARC-Payload-Length", r"(\d+)").try_cast("long").alias("noted_bytes"),
                     F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
             .withColumn("start", F.sum(F.col("bytes") + len(OPENING)).over(in_file) - F.col("bytes") - 2 * len(OPENING))
             .where("start >= 0")
             .withColumn("next", F.col("start") + len(OPENING) + F.col("head") + F.col("length") + len(BLANK_LINE))
             .withColumn("breaks", ~F.col("next").eqNullSafe(F.lead("start").over(in_file)))
             .withColumn("run", F.sum(F.col("breaks").cast("int")).over(in_file) - F.col("breaks").cast("int")))
    index = materialize(spark, index, "archive-index")
    candidates = index.join(_reached_runs(spark, index), ["archive", "run"], "left").withColumn("is_record", F.coalesce(F.col("start") >= F.col("entry"), F.lit(False)))
    records = candidates.where("is_record")

    # Payloads that hold an opening lie in several pieces: put those together again.
    owner = F.last(F.when(F.col("is_record"), F.struct("start", "length", "digest")), ignorenulls=True).over(in_file)
    split = (candidates.withColumn("owner", owner).where("owner.length is not null and owner.digest is null")
             .select("archive", "block", "place", F.col("owner.start").alias("start"), F.col("owner.length").alias("length")))
    split = materialize(spark, split, "split-records")
    if split.limit(1).count():
        joined = (_pieces(spark, path).join(broadcast_if_small(split), ["archive", "block", "place"])
                  .groupBy("archive", "start", "length").agg(F.sort_array(F.collect_list(F.struct("block", "place", "value"))).alias("parts"))
                  .withColumn("value", F.array_join("parts.value", OPENING)))
        payload = _payload(text, F.col("length").cast("int"))
        mended = joined.select("archive", "start", F.sha2(payload, 256).alias("_digest"), F.octet_length(payload).cast("long").alias("_bytes"))
        records = (records.join(mended, ["archive", "start"], "left")
                   .withColumn("digest", F.coalesce("digest", "_digest")).withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")))
    revisit = F.col("record_type") == "revisit"
    return records.select("page_id", "url", "record_type", "refers_to",
                          F.when(revisit, F.col("noted_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                          F.when(revisit, F.col("noted_digest")).otherwise(F.col("digest")).alias("payload_digest"))


def page_archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and list the records read back from them."""
    path = output_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path)
