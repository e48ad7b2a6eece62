"""Records about a person: copies for them before an erasure, and their removal from files exchanged with partners.

Before an erasure each requester gets a copy of all their records, one file
per request.  The erasure of tables leaves the files alone that were
exchanged with the mail partner; ``erase_from_files`` removes requesters
from those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import export
from larder.plans.erasure import CUSTOMER_KEYED_TABLES, FORM_TABLE, identity_form_matches, request_response_keys
from larder.plans.profiles import as_text
from larder.sources.files import relative_path, write_named_files
from larder.sources.scratch import checkpoint_root

SUBJECT_TABLES = (*CUSTOMER_KEYED_TABLES, FORM_TABLE, "shipments", "tickets")


def _records(table: DataFrame, name: str, keys: DataFrame) -> DataFrame:
    """The distinct rows of ``table`` that have a request's key, as text, with their number of copies.

    ``keys`` holds ``_ticket`` and columns of the table.
    """
    on = [c for c in keys.columns if c != "_ticket"]
    rows = table.join(keys.distinct(), on).groupBy("_ticket", *table.columns).count()
    fields = [part for f in table.schema for part in (F.lit(f.name), as_text(F.col(f.name), f.dataType))]
    return rows.select(
        F.col("_ticket").alias("ticket_id"), F.lit(name).alias("table_name"), F.create_map(*fields).alias("record"), F.col("count").alias("copies")
    )


def subject_records(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Every record about each valid request's person: ``ticket_id``, ``table_name``, ``record`` and ``copies``.

    A person's records are the rows under their user id, the shipments of
    their orders, their form responses (found by user id or e-mail) and
    their tickets.  Records are found by joins, so a person with very many
    is spread over tasks.
    """
    asked = requests.select(F.col("ticket_id").alias("_ticket"), "requester_id", F.col("user_id").alias("customer_id"))
    accounts = asked.select("_ticket", "customer_id")
    orders = [
        tables[f"{kind}_orders"].join(accounts, "customer_id").select(
            "_ticket", F.col(f"{kind}_order_id").alias("order_id"), F.lit(kind).alias("order_kind")
        )
        for kind in ("oven", "meal")
    ]
    responses = request_response_keys(requests, identity_form_matches(requests, tables[FORM_TABLE]))
    keys = {name: accounts for name in CUSTOMER_KEYED_TABLES} | {
        "shipments": orders[0].unionByName(orders[1]),
        FORM_TABLE: responses.withColumnRenamed("ticket_id", "_ticket"),
        "tickets": asked.select("_ticket", "requester_id"),
    }
    return reduce(DataFrame.unionByName, (_records(tables[name], name, keys[name]) for name in SUBJECT_TABLES))


def write_subject_files(records: DataFrame, out_dir: str) -> DataFrame:
    """Write one file of JSON lines per request, ``<ticket_id>.jsonl``, in place of its earlier one; returns the files' records."""
    line = F.to_json(F.struct("table_name", "record", "copies"))
    name = F.concat(F.col("ticket_id").cast("string"), F.lit(".jsonl"))
    write_named_files(records.select(name.alias("file"), F.struct("table_name", line).alias("ord"), line.alias("line")), out_dir)
    ticket = F.regexp_extract(F.col("_metadata.file_name"), "^(-?[0-9]+)", 1).cast("bigint").alias("ticket_id")
    row = F.from_json("value", "table_name string, record map<string,string>, copies bigint")
    lines = records.sparkSession.read.schema("value string").option("pathGlobFilter", "*.jsonl").text(out_dir)
    return lines.select(ticket, row.alias("row")).select("ticket_id", "row.*")


# ---------------------------------------------------------------------------
# Files exchanged with the mail partner
# ---------------------------------------------------------------------------


def delivered_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of the delivered CSV files for ``erase_from_files``."""
    record = export.csv_line(export.EXPORT_COLUMNS)
    is_header = record == export.csv_header(export.EXPORT_COLUMNS)
    return export.delivered_rows(spark, out_dir).select(
        F.col("file_name").alias("file"), F.col("position").alias("ord"), record.alias("line"),
        is_header.alias("is_header"), F.col("customer_number").alias("person"),
    )


def response_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of the converted response files for ``erase_from_files``."""
    lines = spark.read.schema("value string").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").text(out_dir)
    # Gzipped files are not split, so positions increase along each file.
    return lines.select(
        relative_path(F.col("_metadata.file_path"), out_dir).alias("file"), F.monotonically_increasing_id().alias("ord"),
        F.col("value").alias("line"), F.lit(False).alias("is_header"), F.get_json_object("value", "$.lead_id").alias("person"),
    )


def erase_from_files(lines: DataFrame, requests: DataFrame, out_dir: str, compression: str = "none") -> DataFrame:
    """Remove the requesters' records from the files under ``out_dir`` that ``lines`` were read from.

    Returns ``file_name``, ``records_removed``, ``records_left`` and
    ``rewritten`` for each file with records.  Only those that hold a requester are
    written again, and each is replaced in one step: a stopped run leaves
    every file whole, and the next run finishes the work.  A file that loses
    all its records stays, with its header if it has one.
    """
    checkpoint_root(lines.sparkSession)
    people = requests.select(F.col("user_id").cast("string").alias("person")).distinct().withColumn("asked", F.lit(True))
    marked = lines.join(people, "person", "left").withColumn("erased", F.col("asked").isNotNull() & ~F.col("is_header"))
    counts = marked.groupBy(F.col("file").alias("file_name")).agg(
        F.count_if("erased").alias("records_removed"),
        F.count_if(~F.col("erased") & ~F.col("is_header")).alias("records_left"),
    )
    # Frozen, since the files it was counted from are about to change.
    report = counts.withColumn("rewritten", F.col("records_removed") > 0).checkpoint(eager=True)
    names = [r.file_name for r in report.where("rewritten").select("file_name").collect()]
    if names:
        changed = report.where("rewritten").select(F.col("file_name").alias("file"))
        write_named_files(marked.where(~F.col("erased")).join(changed, "file", "left_semi"), out_dir, compression, names)
    return report
