"""Reference SQL for queries whose result SQL can state, one file per query.

The files are DuckDB SQL over the stored and raw tables registered as views
under their table names; tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
