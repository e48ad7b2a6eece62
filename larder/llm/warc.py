"""Web archives (WARC 1.1): write pages, read them back with verified boundaries.

Writing.  Each page becomes a record with an HTTP response as its block.
Of pages with equal payloads one is stored as a ``response``; the others
become ``revisit`` records that refer to it and hold the HTTP header only.
A record ends with two line ends, which serve as the line separator of
Spark's text writer: archives are written by all tasks, atomically, to any
file system that Spark reaches.

Reading.  Archives are split between tasks at any byte, so a task cannot
know whether the magic ``WARC/1.1`` it meets starts a record or stands in a
page about web archives.  Every place with the magic is a *candidate*, and
its header tells where its *successor* must start.  Only candidates that
can be reached from the start of their file are records.  Candidates that
follow each other without a gap form *runs*, and runs that can be reached
are found by pointer jumping: each round doubles the length of the jumps,
so n runs take log2(n) rounds over a table of offsets, not of pages.  A file
without false candidates is one run.  Pieces of a record that false
candidates cut apart are joined again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import freeze, freeze_as_table, fresh_path
from larder.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads of fewer bytes are stored in full each time.
MIN_REVISIT_BYTES = 0

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: 40 bits, 8 digits, at a time."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_warc(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: dt.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row to archives in folder ``path``.

    The record id is ``<urn:page:KEY>``.  A null payload is empty.  Of equal
    payloads of at least ``min_revisit_bytes`` bytes the row with the
    largest key is the response; rows that repeat that key are responses,
    too, and rows without a key revisit it.  A record without a key has no
    id; other columns are left out.  A null URL leaves its field out; blanks and line ends in a URL are
    escaped.  An empty table writes archives without records.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    repeated = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n"))
    originals = freeze_as_table(repeated.where("n > 1").select("digest", "original"), "originals")
    linked = rows.join(originals, "digest", "left").withColumn("revisit", F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("key")))
    urn = lambda number: F.concat(F.lit("<urn:page:"), number, F.lit(">"))
    if_revisit = lambda value: F.when(F.col("revisit"), value)
    escaped = F.col("url")
    for blank in (" ", "\t", "\r", "\n"):
        escaped = F.replace(escaped, F.lit(blank), F.lit(f"%{ord(blank):02X}"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    header = _lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("key"))),
        ("WARC-Date", F.lit(stamp)),
        ("WARC-Target-URI", escaped),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", if_revisit(F.lit(_PROFILE))),
        ("WARC-Refers-To", if_revisit(urn(F.col("original")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    records = linked.withColumn("block", block).select(F.concat(F.lit(MAGIC), header, F.lit("\r\n"), "block"))
    records.write.option("lineSep", END).text(path)


def _head(text: Column) -> Column:
    """What stands before the first empty line."""
    return F.substring_index(text, END, 1)


def _field(head: Column, name: str) -> Column:
    """A header field's value, or null."""
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def reachable(links: DataFrame) -> DataFrame:
    """The places (file, at) that a chain of links (file, at, to) joins to ``at`` = 0 of their file."""
    hops = freeze(links.select("file", "at", "to"))
    reached = freeze(hops.where("at = 0").select("file", "at"))
    count = reached.count()
    while True:
        # Jumps from all that is reached, then jumps of twice the length.
        landed = reached.join(hops, ["file", "at"]).select("file", F.col("to").alias("at"))
        known = links.select("file", "at").join(landed.unionByName(reached).distinct(), ["file", "at"], "left_semi")
        reached = freeze(known)
        if count == (count := reached.count()):
            return reached
        onward = hops.select("file", F.col("at").alias("to"), F.col("to").alias("end"))
        hops = freeze(hops.join(onward, ["file", "to"]).select("file", "at", F.col("end").alias("to")))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives in a folder: its header fields, ``http`` header and ``payload``.

    Text that no record owns (a damaged tail, say) is left out; folders
    without records give no rows.  The payload of a revisit is empty.
    """
    size = len(MAGIC)
    # One scan, frozen: how files are split between tasks may differ from scan to scan.
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    head = _head(F.col("value"))
    length = _field(head, "Content-Length").try_cast("bigint")
    pieces = freeze_as_table(
        pieces.withColumn("length", F.octet_length("value")).withColumn("step", F.octet_length(head) + length + size + 2 * len(END)),
        "archive-pieces",
    )
    # A piece starts after the magic; its place follows from the lengths of all pieces before it in its file.
    in_file = Window.partitionBy("file").orderBy("part", "row")
    before = F.sum(F.col("length") + size).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    places = freeze(
        pieces.select("file", "part", "row", "length", "step")
        .withColumn("at", F.coalesce(before, F.lit(0)) - size)
        .where("at >= 0")
        .select("file", "row", "at", (F.col("at") + size + F.col("length")).alias("end"), (F.col("at") + F.col("step")).alias("to"))
    )
    # A run starts where the piece before doesn't lead, or where a link that skips pieces does.
    skipped_to = places.where("to > end").select("file", F.col("to").alias("at"), F.lit(True).alias("skipped_to")).distinct()
    upto = Window.partitionBy("file").orderBy("at")
    starts = F.col("skipped_to").isNotNull() | ~F.lag("to").over(upto).eqNullSafe(F.col("at"))
    runs = places.join(freeze_as_table(skipped_to, "skips"), ["file", "at"], "left").withColumn("starts", starts)
    runs = freeze(runs.withColumn("run", F.max(F.when(F.col("starts"), F.col("at"))).over(upto)).drop("starts", "skipped_to"))
    links = runs.groupBy("file", F.col("run").alias("at")).agg(F.max_by("to", F.col("at")).alias("to"))
    records = reachable(links).select("file", F.col("at").alias("run"), F.lit(True).alias("reached"))
    record = F.col("reached").isNotNull() & F.col("to").isNotNull()
    marked = runs.join(records, ["file", "run"], "left").withColumn("record", record)
    # Pieces that false candidates cut off, and the records they belong to: few or none, as a rule.
    cut = marked.where(~F.col("record") | (F.col("end") < F.col("to")))
    owner = F.last(F.when(F.col("record"), F.struct("at", "to")), ignorenulls=True).over(upto)
    cut = freeze_as_table(cut.withColumn("owner", owner).select("row", "at", "owner"), "cut-pieces")
    whole = pieces.where("length > 0").join(cut, "row", "left_anti").select("value")
    joined = (
        pieces.join(cut, "row")
        .where(F.col("at") < F.col("owner.to"))
        .groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value"))
    )
    head = _head(F.col("value"))
    body = F.col("value").cast("binary").substr(F.octet_length(head) + len(END) + 1, _field(head, "Content-Length").cast("int"))
    blocks = whole.unionByName(joined).select(head.alias("head"), body.alias("block"))
    http = _head(F.col("block").cast("string"))
    return blocks.select(
        _field(F.col("head"), "WARC-Type").alias("type"),
        _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("uri"),
        _field(F.col("head"), "WARC-Date").alias("date"),
        F.replace(_field(F.col("head"), "WARC-Payload-Digest"), F.lit("sha1:")).alias("digest"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        http.alias("http"),
        F.expr(f"substring(block, octet_length(substring_index(cast(block as string), '\\r\\n\\r\\n', 1)) + {len(END) + 1})").alias("payload"),
    )


def run_warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record's full payload."""
    path = fresh_path(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    response = F.col("type") == "response"
    page = lambda urn: F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).cast("bigint")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(_field(F.col("http"), "Content-Length").cast("bigint")).cast("bigint").alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(~response, page("refers_to")).alias("refers_to"),
    )
