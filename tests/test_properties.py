"""Generated-input checks: ticket parsing and CSV rendering against direct Python readings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.plans import erasure

KEYS = st.sampled_from(["UserID", "Email", "Commitment", "Note", "userid", ""])
VALUES = st.one_of(
    st.sampled_from(["7", "007", "-3", "+4", " 12 ", "true", "FALSE", "no", "", "a: b", "x@y", "99999999999999999999", "1\r"]),
    st.text(alphabet="ab1: \r", max_size=5),
)
LINE = st.one_of(st.tuples(KEYS, VALUES).map(lambda kv: f"{kv[0]}: {kv[1]}"), st.text(alphabet="ab: ", max_size=6))
DESCRIPTION = st.one_of(st.none(), st.lists(LINE, min_size=0, max_size=4).map("\n".join), st.lists(LINE, max_size=3).map(lambda ls: "\n".join(ls) + "\n"))

_INT = re.compile(r"[+-]?[0-9]+")


def _typed_int(v):
    if v is None or v.lower() in ("true", "false"):
        return None
    t = v.strip()
    if _INT.fullmatch(t):
        n = int(t)
        if -(2**63) <= n < 2**63:
            return n
    return None


def _truth(v):
    if v is None:
        return False
    if v.lower() in ("true", "false"):
        return v.lower() == "true"
    n = _typed_int(v)
    if n is not None:
        return n != 0
    return len(v) > 0


def expected(description):
    if description is None:
        return (False, None, None, None, None, False)
    fields = {}
    for line in description.split("\n"):
        parts = line.split(": ")
        if len(parts) != 2:
            return (False, None, None, None, None, False)
        fields[parts[0]] = parts[1]
    uid, email, commit = fields.get("UserID"), fields.get("Email"), fields.get("Commitment")
    return (True, _typed_int(uid), uid, email, commit, _truth(commit))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DESCRIPTION, min_size=1, max_size=12))
def test_parse_matches_python_reading(spark, descriptions):
    # Generated descriptions, made up for the test.
    rows = [(i, 100 + i, "hold", ["delete_request"], d) for i, d in enumerate(descriptions)]
    df = spark.createDataFrame(rows, "id bigint, requester_id bigint, status string, tags array<string>, description string")
    got = {
        r.id: (r.parsed, r.user_id, r.user_id_text, r.email, r.commitment_text, r.commitment)
        for r in erasure.parse_tickets(df).collect()
    }
    assert got == {i: expected(d) for i, d in enumerate(descriptions)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab,"\r\n #é\\ ', max_size=8)), min_size=1, max_size=10))
def test_csv_lines_read_back_with_standard_rules(spark, values):
    import csv
    import io

    from larder.plans import export

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    lines = [r.line for r in export.csv_lines(df).collect()]
    parsed = list(csv.reader(io.StringIO("\n".join(lines) + "\n"), strict=True))
    assert parsed[0] == ["n", "v"]
    got = {int(n): v for n, v in parsed[1:]}
    want = {i: ("" if v is None else v) for i, v in enumerate(values)}
    assert got == want


FIELD = st.text(alphabet='ab|" é', max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=4).flatmap(lambda w: st.lists(st.lists(FIELD, min_size=w, max_size=w), min_size=1, max_size=6)))
def test_delimited_records_match_python_reader(spark, workdir, rows):
    import csv
    import io
    import json
    import os
    import uuid

    from larder.sources import files

    # Generated partner file, made up for the test.
    width = len(rows[0])
    header = [f"c{i}" for i in range(width)]
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter="|", quotechar='"', lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    folder = os.path.join(workdir, uuid.uuid4().hex)
    os.makedirs(folder)
    with open(os.path.join(folder, "R_CLIENT_OUTPUT_1.TXT"), "w", encoding="utf-8", newline="") as h:
        h.write(buf.getvalue())
    got = files.delimited_records(spark, files.list_files(spark, folder)).collect()
    assert not any(r.ragged for r in got)
    want = [dict(zip(header, r)) for r in csv.reader(io.StringIO(buf.getvalue()), delimiter="|")][1:]
    assert sorted(json.dumps(json.loads(r.record), sort_keys=True) for r in got) == sorted(
        json.dumps(w, sort_keys=True) for w in want
    )
