"""Reference SQL for DuckDB, kept beside the operators as ``<job name>.sql`` files.

Each file states the same result as the Spark job of that name over the raw
input tables (registered as views under their table names). They are used by
the tests to check the Spark plans against an independent engine.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "operators")


def all_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every reference file."""
    out = {}
    for name in sorted(os.listdir(_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
