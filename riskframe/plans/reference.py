"""Reference SQL of the jobs, as plain DuckDB-compatible SQL over the raw tables.

Each ``sql/<name>.sql`` states what the job of the same name returns, over
views named like the tables. A ``{other}`` placeholder inlines ``sql/other.sql``
so that shared definitions (such as the usable transactions) are written once.
The test suite runs these statements with DuckDB and compares them with the
Spark jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of the jobs with reference SQL (shared fragments excluded)."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return [n for n in names if n not in SHARED_FRAGMENTS]


# Fragments inlined by other statements; they are not jobs themselves.
SHARED_FRAGMENTS = {"usable_transactions", "numeric_values", "box_values", "rfm_kmeans", "labelled_numeric_long", "monotonic_bin_counts"}
