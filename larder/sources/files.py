"""File sources and sinks: listings, staged scans, delimited text, CSV and JSON lines.

Every reader here is a Spark file source, so files are split into tasks
and read in parallel.  File selection by prefix goes into the path (less
listing); selection by pattern is a filter on the ``_metadata.file_path``
column, which Spark applies to the file index before any file is opened.
Lineage (the file a row came from) also comes from ``_metadata``.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.functions.json import json_text, pairs_last_wins


def _root_uri_pattern(root: str) -> str:
    """Regex capturing the part of a file URI below ``root`` (scheme and encoding ignored)."""
    path = root.rstrip("/")
    if "://" in path:
        path = path.split("://", 1)[1]
        path = path[path.index("/"):] if "/" in path else ""
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return r"^.*?\Q" + path + r"\E/(.*)$"


def decoded_path(uri: Column) -> Column:
    """A file URI from ``_metadata.file_path`` with percent-escapes decoded ('+' kept)."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(uri: Column, root: str) -> Column:
    """Path of a file relative to ``root``."""
    return F.regexp_extract(decoded_path(uri), _root_uri_pattern(root), 1)


def with_lineage(df: DataFrame, root: str, name: str = "source_file") -> DataFrame:
    """Add the source file of each row, relative to ``root``."""
    return df.withColumn(name, relative_path(F.col("_metadata.file_path"), root))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Files under ``root``: path (URI), name, relative path, modification time, length.

    Uses the binary file source without its ``content`` column, so no file
    is opened; only the listing is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
        .select("path", "modificationTime", "length")
    )
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.regexp_extract("path", _root_uri_pattern(root), 1).alias("relative_path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
    )


# ---------------------------------------------------------------------------
# Staged scans
# ---------------------------------------------------------------------------


def staged_scan(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    where: str | Column | None = None,
    prefix: str = "",
    pattern: str | None = None,
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the files under ``root/prefix`` whose relative path fully matches ``pattern``.

    The prefix narrows the listing; the pattern filters the file index via
    ``_metadata.file_path`` before files are opened; then rows are filtered
    and projected (both pushed into the scan for columnar formats).
    """
    path = root.rstrip("/") + "/" + prefix.lstrip("/") if prefix else root
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if pattern is not None:
        rel = relative_path(F.col("_metadata.file_path"), root)
        df = df.where(rel.rlike("^(?:" + pattern + ")$"))
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


# ---------------------------------------------------------------------------
# CSV
# ---------------------------------------------------------------------------

# Reading options for header CSV whose fields may be padded: trim, NULL for
# empty fields, short rows padded with NULL and long rows cut.
TRIMMED_CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def _trim_quoted(df: DataFrame) -> DataFrame:
    """Trim text fields once more: the reader leaves white space inside quotes."""
    space = F.lit(" \t\r\n")
    return df.select(*(F.btrim(f"`{c}`", space).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes))


def csv_scan(spark: SparkSession, path: str, schema: StructType | str, options: dict | None = None) -> DataFrame:
    """Header CSV read into a declared schema; fields trimmed; ragged rows tolerated."""
    opts = dict(TRIMMED_CSV_OPTIONS, **(options or {}))
    return _trim_quoted(spark.read.options(**opts).schema(schema).csv(path))


def tolerant_load(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: dict | None = None,
) -> DataFrame:
    """Read a typed CSV without failing on bad records.

    Fields are read as text and converted with ``try_cast``; a record is
    bad (``rejected``) when a non-empty field does not convert.  The raw
    text of each field is kept in ``_raw_<name>`` columns for quarantine.
    """
    opts = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "encoding": "UTF-8"}
    opts.update(options or {})
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.options(**opts).schema(text_schema).csv(path)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = F.lit(False)
    for f in schema.fields:
        c = F.col(f.name)
        bad = bad | (c.isNotNull() & (c != "") & c.try_cast(f.dataType).isNull())
    return raw.select(*typed, bad.alias("rejected"), *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields])


def split_rejects(loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good typed rows, and bad rows with their raw text, from ``tolerant_load``."""
    raw_cols = [c for c in loaded.columns if c.startswith("_raw_")]
    typed_cols = [c for c in loaded.columns if not c.startswith("_raw_") and c != "rejected"]
    good = loaded.where(~F.col("rejected")).select(*typed_cols)
    bad = loaded.where(F.col("rejected")).select(*[F.col(c).alias(c[len("_raw_"):]) for c in raw_cols])
    return good, bad


def infer_integer_or_text(df: DataFrame) -> StructType:
    """Schema of text columns: bigint where every non-empty value is a 64-bit integer, else string.

    One aggregate pass over the data decides all columns at once.
    """
    checks = [
        F.bool_and(
            F.when(F.col(c).isNull(), F.lit(True)).otherwise(
                F.col(c).rlike(r"^[+-]?[0-9]+$") & F.col(c).try_cast("bigint").isNotNull()
            )
        ).alias(c)
        for c in df.columns
    ]
    row = df.agg(*checks).collect()[0]
    return StructType(
        [StructField(c, LongType() if row[c] in (True, None) else StringType()) for c in df.columns]
    )


def infer_table(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """One CSV file typed by inference (integers or text) with lower-cased column names."""
    opts = dict(TRIMMED_CSV_OPTIONS, **(options or {}))
    raw = _trim_quoted(spark.read.options(**opts).csv(path))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    schema = infer_integer_or_text(raw)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Text lines of ``paths`` with their file, the file block they came from and a position.

    Positions increase along each file within a task, so a file's first
    line is the lowest position among the rows of its first block.
    """
    return spark.read.text(paths).select(
        "value",
        decoded_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per file: the position and text of its first line (one aggregate, no file loop)."""
    return (
        lines.where(F.col("_block") == 0)
        .groupBy("path")
        .agg(F.min_by(F.struct("_pos", "value"), "_pos").alias("_h"))
        .select("path", F.col("_h._pos").alias("_head_pos"), F.col("_h.value").alias("_header"))
    )


def _header_names(line: str, sep: str = ",") -> tuple[str, ...]:
    return tuple(c.strip().lower() for c in next(csv.reader([line], delimiter=sep)))


def load_by_name(
    spark: SparkSession,
    files: list[str],
    schema: StructType,
    options: dict | None = None,
    lineage_root: str | None = None,
) -> DataFrame:
    """Read CSV files whose headers may differ in order, case and extra columns.

    Each file's header maps onto the declared schema by name, ignoring
    case; extra columns are dropped and missing ones are NULL.  Headers are
    read for all files in one Spark pass, files with the same header share
    one read, and the layouts are stacked with ``unionByName``.
    """
    opts = dict(TRIMMED_CSV_OPTIONS, **(options or {}))
    by_header: dict[tuple[str, ...], list[str]] = {}
    if files:
        # Headers of all files in one pass; only one short line per file reaches the driver.
        for row in first_lines(numbered_lines(spark, files)).select("path", "_header").collect():
            by_header.setdefault(_header_names(row._header or "", opts.get("sep", ",")), []).append(row.path)
    parts = []
    for header, group in by_header.items():
        df = spark.read.options(**opts).csv(group)
        df = df.toDF(*header)
        cols = []
        for field in schema.fields:
            name = field.name.lower()
            src = F.col(f"`{name}`") if name in header else F.lit(None)
            cols.append(src.try_cast(field.dataType).alias(field.name))
        if lineage_root is not None:
            cols.append(relative_path(F.col("_metadata.file_path"), lineage_root).alias("source_file"))
        parts.append(df.select(*cols))
    if not parts:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("source_file", F.lit(None).cast("string")) if lineage_root else empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# JSON lines
# ---------------------------------------------------------------------------


def json_raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the JSON-lines files under ``root`` (plain or gzipped).

    ``raw_data`` is the line when it is one valid JSON value, else NULL;
    ``filename`` is the file's path relative to ``root``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return lines.select(
        json_text(F.col("value")).alias("raw_data"),
        relative_path(F.col("_metadata.file_path"), root).alias("filename"),
    )


# ---------------------------------------------------------------------------
# Files with exact names
# ---------------------------------------------------------------------------


def write_named_files(lines: DataFrame, out_dir: str, compression: str = "none", names: Iterable[str] = ()) -> None:
    """Write rows ``(file, ord, line)`` as one text file per ``file`` under ``out_dir``, in ``ord`` order.

    One task sorts and streams the lines of a file; files are written side
    by side.  Rows without ``ord`` are streamed unsorted, in any order, so a
    large file takes no more memory than a small one.  Files get their names by a rename once all are complete: a
    stopped run leaves no partial file, and an earlier file of the same name
    is replaced in one step.  Those of ``names`` that have no lines become
    empty files.
    """
    spark = lines.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    # A fixed number of tasks: many small files take long to write, though they hold few bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.withColumn("file", F.coalesce("file", F.lit(""))).repartition(tasks, "file")
    if "ord" in lines.columns:
        dealt = dealt.sortWithinPartitions("file", "ord")
    with _open_files(spark, 0 if "ord" in lines.columns else OPEN_FILES):
        # Tasks move their own files; nobody reads the staging folder before all are done.
        dealt.select("file", "line").write.partitionBy("file").options(**_TASKS_COMMIT, compression=compression).text(staging)
    if names:
        nothing = spark.createDataFrame([], "line string").coalesce(1)
        nothing.write.option("compression", compression).text(f"{staging}/{_NOTHING}")
    _put_in_place(spark, staging, out_dir.rstrip("/"), names)


#: Folder beside the staged files that holds an empty file.
_NOTHING = "nothing"
_TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

#: Files that a task writes side by side before it sorts its lines by file, and renames under way at once.
OPEN_FILES = 100
RENAMES = 32


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` files side by side instead of sorting its rows by file."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _put_in_place(spark: SparkSession, staging: str, out_dir: str, names: Iterable[str]) -> None:
    """Move the only part of each ``file=<name>`` folder to ``out_dir/<name>``; touches metadata only."""
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    root = hadoop.Path(staging)
    store = root.getFileSystem(conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = context._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    context_of = hadoop.FileContext.getFileContext(root.toUri() if root.toUri().getScheme() else store.getUri(), conf)

    def only_part(folder):
        (part,) = (f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-"))
        return part

    def place(part, name: str) -> None:
        target = hadoop.Path(f"{out_dir}/{name}")
        # A plain rename is much cheaper, but need not replace a file.
        if name in present or not store.rename(part, target):
            context_of.rename(part, target, replace)

    staged = {unquote(f.getPath().getName().partition("=")[2]): f.getPath() for f in store.listStatus(root) if f.getPath().getName().startswith("file=")}
    present = set()
    for folder in {name.rpartition("/")[0] for name in {*staged, *names}}:
        path = hadoop.Path(f"{out_dir}/{folder}" if folder else out_dir)
        store.mkdirs(path)
        present |= {f"{folder}/{f.getPath().getName()}".lstrip("/") for f in store.listStatus(path)}
    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(lambda item: place(only_part(item[1]), item[0]), staged.items()))
    for name in set(names) - set(staged):
        copy = hadoop.Path(root, uuid.uuid4().hex)
        hadoop.FileUtil.copy(store, only_part(hadoop.Path(root, _NOTHING)), store, copy, False, conf)
        place(copy, name)
    store.delete(root, True)


# ---------------------------------------------------------------------------
# Delimited partner files
# ---------------------------------------------------------------------------

PIPE = "|"


def delimited_records(spark: SparkSession, files: DataFrame, sep: str = PIPE) -> DataFrame:
    """Parse header-first delimited files into one JSON object per data line.

    ``files`` lists the files (column ``path``, plus any key columns to
    carry).  Each file's first line is its header: it is found as the first
    row of the file's first block, so files are read in parallel and may
    each have their own header.  Values are unquoted ('"' quoting, doubled
    inner quotes); an empty field is "" and never NULL.  Lines whose field
    count differs from the header's come back with ``ragged = true``.
    ``position`` sorts a file's lines as they stand in it.
    """
    paths = [r.path for r in files.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "path string, record string, ragged boolean, line string, position struct<block: bigint, line: bigint>")
    text = numbered_lines(spark, paths)
    heads = first_lines(text)
    body = text.join(heads, "path").where(F.col("_pos") != F.col("_head_pos"))
    width = int(
        heads.agg(F.max(F.size(F.split("_header", "\\" + sep, -1)))).collect()[0][0] or 0
    ) + 1
    csv_schema = ", ".join(f"c{i} string" for i in range(width))
    fields = F.from_csv(
        F.col("value"),
        csv_schema,
        {"sep": sep, "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"},
    )
    header = F.split(F.col("_header"), "\\" + sep, -1)
    position = F.struct(F.col("_block").alias("block"), F.col("_pos").alias("line")).alias("position")
    parsed = body.select("path", "value", header.alias("_names"), fields.alias("_f"), position)
    # Field count from the separators outside quoted sections (the parser turns "" into NULL).
    unquoted = F.regexp_replace(F.col("value"), r'"([^"]|"")*"', "")
    count = F.size(F.split(unquoted, "\\" + sep, -1))
    cells = F.array(*[F.col(f"_f.c{i}") for i in range(width)])
    values = F.transform(F.slice(cells, 1, F.least(count, F.lit(width))), lambda v: F.coalesce(v, F.lit("")))
    record = F.to_json(F.map_from_entries(pairs_last_wins(F.col("_names"), values)))
    ragged = count != F.size("_names")
    return parsed.select(
        "path",
        record.alias("record"),
        ragged.alias("ragged"),
        F.col("value").alias("line"),
        "position",
    )
