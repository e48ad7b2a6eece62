"""JSON helpers on top of Spark's VARIANT functions.

``try_parse_json`` is lenient where raw landing tables need a strict answer:
it accepts trailing text after a complete value ("5 tasks" parses as 5).  The
helpers here apply the standard rules: the whole text must be one value.  A
repeated key is allowed, and its last value wins.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _closed_by_digest(text: Column) -> tuple[Column, Column]:
    """The text parsed as the first of two list elements, and the second, which no text can hold itself."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.md5(text.cast("binary"))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))), digest


def json_variant(text: Column) -> Column:
    """The value as VARIANT when ``text`` is exactly one JSON value (white space around it allowed), else NULL."""
    pair, digest = _closed_by_digest(text)
    whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(digest) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (white space around it allowed)."""
    return json_variant(text).isNotNull()


def json_text(text: Column) -> Column:
    """The text itself when it is valid JSON, else NULL (the raw-landing form of a value)."""
    return F.when(is_json(text), F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def pairs_last_wins(names: Column, values: Column) -> Column:
    """Zip names with values up to the shorter list; a repeated name keeps its last value.

    Returns an array of ``(name, value)`` structs ready for ``map_from_entries``.
    """
    n = F.least(F.size(names), F.size(values))
    pairs = F.arrays_zip(F.slice(names, 1, n).alias("name"), F.slice(values, 1, n).alias("value"))

    def last_ones(pairs: Column) -> Column:
        later = lambda i: F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0)))
        return F.filter(pairs, lambda p, i: ~F.exists(later(i), lambda q: q["name"] == p["name"]))

    # The pairs are an element of a list here, since an expression inside a lambda is computed anew for every element.
    return F.transform(F.array(pairs), last_ones)[0]


def promote_json_key(df, column: str, path: str, dtype: str, name: str, strict: bool = False):
    """Lift a field of a JSON value into a typed column.

    ``column`` holds a VARIANT or JSON text; ``path`` is a JSON path such as
    ``$.lead_id``.  By default a missing field or a value that does not
    convert gives NULL; ``strict`` fails the job instead.
    """
    src = F.col(column)
    if dict(df.dtypes).get(column) == "string":
        src = json_variant(src)
    getter = F.variant_get if strict else F.try_variant_get
    return df.withColumn(name, getter(src, path, dtype))
