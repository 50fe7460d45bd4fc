"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file runs over the tables registered as views under
their own names and returns the same columns as the Spark job.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
