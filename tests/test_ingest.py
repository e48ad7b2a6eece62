"""Mail-response ingestion end to end on a small made-up inbox."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from larder.plans import ingest
from larder.sources import catalog


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as h:
        h.write(text)


def test_ingest_quarantines_skips_landed_and_loads_once(spark, workdir):
    # Made-up partner files for the test.
    inbox, out = f"{workdir}/inbox", f"{workdir}/converted"
    _write(f"{inbox}/RESP_CLIENT_OUTPUT_1.TXT", 'lead_id|name\n1|Ann\n2|"B|x"\n3\n')
    _write(f"{inbox}/NOTES.TXT", "ignored\n")
    db = catalog.scratch_database(spark, f"{workdir}/db")
    tables = (f"{db}.raw", f"{db}.landed", f"{db}.quarantine")

    def run(day, fetch_all=False):
        return ingest.mail_response_ingest(spark, inbox, out, *tables, loaded_at=dt.datetime(2026, 1, day), fetch_all=fetch_all)

    rows = run(1).collect()
    assert sorted(json.loads(r.raw_data)["name"] for r in rows) == ["Ann", "B|x"]
    assert {r.filename for r in rows} == {"data_downloads/RESP_CLIENT_OUTPUT_1.gz"}
    with gzip.open(f"{out}/data_downloads/RESP_CLIENT_OUTPUT_1.gz", "rt") as converted:
        assert [json.loads(line)["lead_id"] for line in converted] == ["1", "2"]
    assert [r.line for r in spark.table(tables[2]).collect()] == ["3"]
    assert run(2).count() == 2  # nothing new
    _write(f"{inbox}/resp_client_output_2.txt", "lead_id|name\n9|Zoë\n")
    assert run(3).count() == 3
    assert run(4, fetch_all=True).count() == 3  # converted again, but each output loads once
    assert sorted(r.landing_key for r in spark.table(tables[1]).collect()) == [
        "data_downloads/RESP_CLIENT_OUTPUT_1.TXT", "data_downloads/resp_client_output_2.txt",
    ]
