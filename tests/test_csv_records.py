"""Reading CSV exports: malformed records keep their text, good ones every value."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from riskframe.plans.transactions import ingest_transaction_files
from riskframe.session import workspace
from riskframe.sources.transactions import RAW_COLUMNS

SCHEMA = T.StructType().add("id", "integer").add("name", "string").add("amount", "double").add("n", "long")
# Each record's text, and the values or the reason that it gives.
RECORDS = [
    ('1,"a, ""b""\r\nc\nd",2.5,3', (1, 'a, "b"\r\nc\nd', 2.5, 3), None),
    ('2," padded ",,', (2, " padded ", None, None), None),
    ('3, Padded ,1e3,9007199254740993', (3, " Padded ", 1000.0, 9007199254740993), None),
    ('4,"",-0.1,0', (4, "", -0.1, 0), None),
    ("5,x,KES 10.0,1", (5, "x", None, 1), "wrong type: amount"),
    ("6,x,1.0", (6, "x", 1.0, None), "not 4 fields"),
    ("7,x,1.0,2,3", (7, "x", 1.0, 2), "not 4 fields"),
    ("8,x,1.0,2.5", (8, "x", 1.0, None), "wrong type: n"),
    ("words", (None, "", None, None), "not 4 fields"),
]


@pytest.fixture
def export(tmp_path):
    """A made-up export with a repeated record, a bad amount, a cut record, a bad time and text with a line break."""
    def record(i, **changes):
        row = dict.fromkeys(RAW_COLUMNS, "1") | {"TransactionId": f"T{i}", "Amount": "-1.25", "TransactionStartTime": "2025-11-01T00:00:00Z"}
        return ",".join((row | changes).values())
    records = [record(1), record(1), record(2, Amount="KES 5"), record(3).rsplit(",", 2)[0], record(4, TransactionStartTime="N/A"),
               record(5, ProductCategory='"air\ntime "', CustomerId="")]
    (tmp_path / "export.csv").write_text("\n".join([",".join(RAW_COLUMNS), *records]))
    return str(tmp_path), records


def test_transactions_are_either_clean_or_quarantined(spark, export):
    path, records = export
    for _ in range(2):  # a rerun replaces both tables
        clean = {r["TransactionId"]: r for r in ingest_transaction_files(spark, path).collect()}
        bad = {r["TransactionId"]: (r["record"], r["reject_reason"]) for r in spark.read.parquet(workspace(spark, "quarantined_records")).collect()}
        assert set(clean) == {"T1", "T5"} and clean["T5"]["ProductCategory"] == "air\ntime " and clean["T5"]["CustomerId"] is None
        assert clean["T1"]["Amount"] == -1.25 and clean["T1"]["TransactionStartTime"].year == 2025
        assert bad == {"T2": (records[2], "wrong type: Amount"), "T3": (records[3], "not 16 fields"), "T4": (records[4], "unexpected time format")}
        assert spark.read.parquet(workspace(spark, "clean_transactions_from_files")).count() == 2
