"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``<job>.sql`` beside the job modules computes, over the input tables
registered as views under their own names, what the job of the same name
returns.  Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files("dqloop.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
