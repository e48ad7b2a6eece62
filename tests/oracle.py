"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, parse_json: bool = False):
    """A hashable, type-stable form of one value."""
    if parse_json and isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return ("badjson", value)
        return ("json", canon(value))
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        d = decimal.Decimal(value)
        if d == d.to_integral_value():
            return ("num", str(int(d)))
        return ("num", format(d.normalize(), "f"))
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        if value == int(value) and abs(value) < 1e15:
            return ("num", str(int(value)))
        return ("num", repr(round(value, 9)))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, str):
        return ("str", value)
    if isinstance(value, dict):
        return ("map", tuple(sorted((canon(k), canon(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(canon(v) for v in value))
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=True))
    return ("other", repr(value))


def canon_rows(rows, json_cols=()):
    out = []
    for r in rows:
        out.append(tuple(canon(v, i in json_cols) for i, v in enumerate(r)))
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, json_cols=(), min_rows=1):
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    got = canon_rows(spark_rows(df), json_cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = canon_rows([tuple(r) for r in cur.fetchall()], json_cols)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert len(got) >= min_rows, f"expected at least {min_rows} rows"
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
