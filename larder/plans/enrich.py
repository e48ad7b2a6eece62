"""Daily customer enrichment through an outside data service.

Customers without a stored enrichment response are turned into pipe-joined
request lines (one per customer and address), numbered without gaps,
frozen, cut into batches of at most 300 lines, packed into one JSON request
per batch and sent to the service.  Responses are decoded into one field map
per returned record and landed in the raw response table keyed by customer;
landed customers are skipped on the next run.

Scale notes: the pending set is a shuffle anti-join (never a broadcast
NOT IN); numbering uses one range exchange plus a checkpoint
(``larder.operators.numbering``); each batch is a group of at most 300 rows,
so packing is a bounded ``collect_list``; calls to the service happen in
``mapInPandas`` tasks, one client per task, with the number of concurrent
callers set by repartitioning the (small) payload table.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import timestamp_literal
from larder.functions.json import json_text, pairs_last_wins, promote_json_key
from larder.operators.numbering import assign_batches, global_row_number
from larder.operators.relational import attach_optional
from larder.sources import catalog
from larder.sources.files import relative_path, write_named_files
from larder.sources.loads import incremental_load
from larder.sources.scratch import checkpoint_root

# Largest batch the service accepts, and the default.
MAX_BATCH_SIZE = 300

# Field layout of a request line, as the service expects it.
REQUEST_LAYOUT = ("fname", "lname", "addr1", "addr2", "city", "state", "zip", "email", "phone", "lead_id")

# Separator of request and response fields.
SEP = "|"

# Member names that hold a record in a service response: 'rec' and a digit, anywhere in the name.
RECORD_KEY_PATTERN = r"rec[0-9]"

# Retries of a failed service call, and the backoff between them (seconds).
CALL_RETRIES = 5
BACKOFF_START_S = 5.0
BACKOFF_CAP_S = 300.0


def pending_customers(customers: DataFrame, done: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Customers still to enrich: those whose id is not among the non-NULL ``done`` ids.

    With ``full_refresh`` every customer is pending.  As with SQL ``NOT IN``,
    a NULL customer id stays pending only while ``done`` holds no id at all;
    that rule is a join on a constant key against at most one row of
    ``done``, so no side is collected or broadcast.
    """
    if full_refresh:
        return customers
    done_ids = done.select(F.col("customer_id").alias("_done_id")).where(F.col("_done_id").isNotNull())
    known = customers.where(F.col("customer_id").isNotNull())
    keep = known.join(done_ids, known.customer_id == done_ids._done_id, "left_anti")
    any_done = done_ids.limit(1).select(F.lit(1).alias("_k"))
    null_ids = customers.where(F.col("customer_id").isNull()).withColumn("_k", F.lit(1))
    keep_nulls = null_ids.join(any_done, "_k", "left_anti").drop("_k")
    return keep.unionByName(keep_nulls)


def request_body(*fields: Column, key: Column) -> Column:
    """Fields joined with ``SEP``, each NULL as the empty string; a NULL key voids the line.

    Values are kept as they are: a separator inside a value shifts the later
    fields, which the service tolerates.
    """
    parts = []
    for f in fields:
        parts += [F.coalesce(f, F.lit("")), F.lit(SEP)]
    return F.concat(*parts, key.cast("string"))


def customer_request_lines(pending: DataFrame, addresses: DataFrame) -> DataFrame:
    """One request line per pending customer and address (no address: NULL address fields)."""
    people = pending.select("customer_id", "first_name", "last_name", "email")
    addr = addresses.select("customer_id", "line_1", "line_2", "city", "state", "zip_cd", "phone_number")
    joined = attach_optional(people, addr, "customer_id")
    body = request_body(
        F.col("first_name"), F.col("last_name"), F.col("line_1"), F.col("line_2"), F.col("city"),
        F.col("state"), F.col("zip_cd"), F.col("email"), F.col("phone_number"),
        key=F.col("customer_id"),
    )
    return joined.select("customer_id", body.alias("request_body"))


def _check_size(size: int) -> int:
    if not 1 <= int(size) <= MAX_BATCH_SIZE:
        raise ValueError(f"batch size must be between 1 and {MAX_BATCH_SIZE}")
    return int(size)


def pending_batches(
    lines: DataFrame, size: int = MAX_BATCH_SIZE, freeze: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Number lines 1..N by (customer_id, request_body) and cut them into batches.

    The numbered lines are frozen (by default checkpointed; ``freeze`` may
    snapshot them into a work table instead), so every batch reads the same
    rows even if a task is recomputed.
    """
    size = _check_size(size)
    numbered = global_row_number(lines, ["customer_id", "request_body"], freeze=freeze)
    return assign_batches(numbered, size).select(
        "row_number", "batch_id", "slot", "customer_id", "request_body"
    )


def batch_count(lines: DataFrame, size: int = MAX_BATCH_SIZE) -> DataFrame:
    """One row: the number of lines and of batches needed (0 for no lines)."""
    size = _check_size(size)
    n = F.count(F.lit(1))
    return lines.agg(n.cast("bigint").alias("lines"), F.ceil(n / F.lit(size)).cast("bigint").alias("batches"))


def batch_payloads(batches: DataFrame) -> DataFrame:
    """One JSON request object per batch mapping ``rec<slot>`` to its line, in slot order.

    A batch holds at most ``MAX_BATCH_SIZE`` rows, so collecting one batch's
    lines is bounded.  ``to_json`` escapes quotes, backslashes and control
    characters and keeps the map's slot order.
    """
    entry = F.struct(
        F.col("slot").alias("slot"),
        F.concat(F.lit("rec"), F.col("slot").cast("string")).alias("key"),
        F.col("request_body").alias("value"),
    )
    grouped = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    as_map = F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["key"], e["value"])))
    return grouped.select("batch_id", "lines", F.to_json(as_map).alias("payload"))


def attribute_list(attributes: DataFrame, column: str = "id") -> DataFrame:
    """One row: the non-NULL attribute ids, ascending, joined with ',' ('' for none).

    The attribute catalog is a small dimension; its ids are sorted as
    numbers before being written in decimal.
    """
    ids = F.array_sort(F.collect_list(F.col(column).cast("bigint")))
    text = F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
    return attributes.where(F.col(column).isNotNull()).agg(F.coalesce(text, F.lit("")).alias("erich_values"))


def decode_responses(responses: DataFrame, response: str = "response") -> DataFrame:
    """One row per returned record: ``batch_id``, ``slot`` and the name-to-value map.

    Every member whose name holds 'rec' and a digit is a record.  Its value
    is split at every separator (empty fields kept) and paired in order with
    the header names, stopping at the shorter list; a repeated header name
    keeps its last value.
    """
    members = F.from_json(F.col(response), "map<string,string>")
    parsed = responses.select("batch_id", members.alias("_m"))
    header = F.split(F.col("_m")["csv_header"], r"\|", -1)
    recs = parsed.select(
        "batch_id", header.alias("_header"), F.explode(F.map_filter("_m", lambda k, v: k.rlike(RECORD_KEY_PATTERN)))
    )
    values = F.split(F.col("value"), r"\|", -1)
    record = F.map_from_entries(pairs_last_wins(F.col("_header"), values))
    return recs.select(
        "batch_id",
        F.regexp_extract("key", r"rec([0-9]+)", 1).cast("bigint").alias("slot"),
        F.when(F.col("value").isNull(), F.create_map().cast("map<string,string>")).otherwise(record).alias("record"),
    )


# ---------------------------------------------------------------------------
# Calls to the outside service
# ---------------------------------------------------------------------------

Client = Callable[[str, str, str], str]
"""A service client: ``call(attribute_list, layout, payload_json) -> response_json``."""

CALL_RESULT_SCHEMA = "batch_id bigint, ok boolean, attempts int, response string, error string"


def _call_with_retries(call: Client, attributes: str, payload: str, retries: int, sleep) -> tuple:
    delay = BACKOFF_START_S
    error = None
    for attempt in range(1, retries + 2):
        try:
            return True, attempt, call(attributes, SEP.join(REQUEST_LAYOUT), payload), None
        except Exception as exc:  # the service's failures are reported as rows
            error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                sleep(min(delay, BACKOFF_CAP_S))
                delay *= 2
    return False, retries + 1, None, error


# Calls to the service made by one task.
BATCHES_PER_TASK = 200


def enrich_batches(
    payloads: DataFrame,
    attributes: DataFrame,
    client_factory: Callable[[], Client],
    batches_per_task: int = BATCHES_PER_TASK,
    retries: int = CALL_RETRIES,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send every batch with the attribute list to the service; one result row per batch.

    ``client_factory`` builds one client per task (tokens and sessions are
    per task, not per row).  A task sends about ``batches_per_task`` batches,
    so a lost one repeats no more calls than that; the client limits its rate.  A batch that still fails after ``retries``
    retries comes back with ``ok = false`` instead of failing the job.
    Spark may rerun a task, so the service sees each batch at least once;
    store the result (as ``customer_enrichment`` does) before reusing it.
    """
    attrs = attribute_list(attributes)
    # The attribute list is exactly one row; it joins every batch on a constant key.
    work = (
        payloads.select("batch_id", "payload").withColumn("_k", F.lit(1))
        .join(F.broadcast(attrs.withColumn("_k", F.lit(1))), "_k")
        .drop("_k")
    )

    def call_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in frames:
            rows = [
                (b, *_call_with_retries(client, a, p, retries, sleep))
                for b, p, a in zip(pdf["batch_id"], pdf["payload"], pdf["erich_values"])
            ]
            yield pd.DataFrame(rows, columns=["batch_id", "ok", "attempts", "response", "error"])

    tasks = max(1, -(-payloads.count() // batches_per_task))
    return work.repartition(tasks, "batch_id").mapInPandas(call_all, CALL_RESULT_SCHEMA)


# ---------------------------------------------------------------------------
# Enrichment responses
# ---------------------------------------------------------------------------


def land_enrichment_records(decoded: DataFrame, landing_root: str, run_id: str) -> None:
    """Write decoded records as JSON lines in slot order, one file per batch of the run.

    A file appears only when complete, so a load never sees half a batch.
    """
    name = F.concat(F.lit(f"parsed_responses_{run_id}_batch"), F.col("batch_id").cast("string"), F.lit(".json"))
    rows = decoded.select(name.alias("file"), F.col("slot").alias("ord"), F.to_json("record").alias("line"))
    write_named_files(rows, landing_root)


def enrichment_reader(spark: SparkSession, landing_root: str, loaded_at: dt.datetime):
    """Reader of landed response files into raw rows keyed by the record's lead id."""

    def read(paths: list[str]) -> DataFrame:
        lines = spark.read.text(paths)
        rows = lines.select(
            json_text(F.col("value")).alias("raw_data"),
            relative_path(F.col("_metadata.file_path"), landing_root).alias("filename"),
            timestamp_literal(loaded_at, ntz=False).alias("updated"),
        )
        return promote_json_key(rows, "raw_data", "$.lead_id", "bigint", "customer_id")

    return read


def load_enrichment_responses(
    spark: SparkSession, landing_root: str, raw_table: str, loaded_at: dt.datetime, full_refresh: bool = False
) -> DataFrame:
    """Load landed response files once into the raw enrichment table; returns the table."""
    incremental_load(
        spark, landing_root, raw_table, enrichment_reader(spark, landing_root, loaded_at),
        full_refresh=full_refresh, loaded_at=loaded_at,
    )
    return spark.table(raw_table)


# ---------------------------------------------------------------------------
# The daily enrichment run
# ---------------------------------------------------------------------------


def enriched_ids(spark: SparkSession, raw_table: str) -> DataFrame:
    """Customer ids already holding a stored response (none while the raw table is missing)."""
    if catalog.table_exists(spark, raw_table):
        return spark.table(raw_table).select("customer_id")
    return spark.createDataFrame([], "customer_id bigint")


def customer_enrichment(
    spark: SparkSession,
    customers: DataFrame,
    addresses: DataFrame,
    attributes: DataFrame,
    client_factory: Callable[[], Client],
    landing_root: str,
    raw_table: str,
    work_database: str,
    run_id: str,
    loaded_at: dt.datetime,
    size: int = MAX_BATCH_SIZE,
    full_refresh: bool = False,
    batches_per_task: int = BATCHES_PER_TASK,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Enrich every customer without a stored response; returns one result row per batch.

    Pending lines are numbered and frozen in a work table (dropped when the
    run ends), packed per batch and sent to the service; answers of
    successful batches are decoded, landed as one file of JSON lines per
    batch under ``landing_root`` and loaded once into the raw table, whose
    customer ids are skipped by the next run.
    """
    work, answers = (f"{work_database}.enrichment_{kind}_{run_id}" for kind in ("work", "results"))
    try:
        pending = pending_customers(customers, enriched_ids(spark, raw_table), full_refresh)
        lines = customer_request_lines(pending, addresses)
        batches = pending_batches(lines, size, freeze=lambda d: catalog.snapshot_table(d, work))
        results = enrich_batches(batch_payloads(batches), attributes, client_factory, batches_per_task, sleep=sleep)
        # Answers are stored before they are decoded: a rerun task must not call the service again.
        results = catalog.snapshot_table(results, answers)
        # The customer is the one whose line was sent: a separator in a name may shift the answer's fields.
        sent = batches.select("batch_id", "slot", F.col("customer_id").cast("string").alias("_id"))
        fields = F.map_filter("record", lambda name, _: name != "lead_id")
        decoded = decode_responses(results.where(F.col("ok"))).join(sent, ["batch_id", "slot"]).select(
            "batch_id", "slot", F.map_concat(F.create_map(F.lit("lead_id"), F.col("_id")), fields).alias("record")
        )
        land_enrichment_records(decoded, landing_root, run_id)
        load_enrichment_responses(spark, landing_root, raw_table, loaded_at, full_refresh)
        checkpoint_root(spark)
        return results.select("batch_id", "ok", "attempts", "error").checkpoint(eager=True)
    finally:
        catalog.drop_table(spark, work)
        catalog.drop_table(spark, answers)
