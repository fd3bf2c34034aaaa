"""Check SQL kept beside the reports, used to check them with DuckDB.

Each ``<report>.sql`` file states in plain SQL, over views named after the
telemetry tables, what a report returns with its default parameters.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("operators", "plans", "streaming", "sources")


def check_sql(name: str) -> str | None:
    """The check SQL of report ``name``, or None when it has none."""
    for folder in _FOLDERS:
        path = os.path.join(_ROOT, folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    return None


def available() -> list[str]:
    """Names of all reports that carry check SQL."""
    names = []
    for folder in _FOLDERS:
        base = os.path.join(_ROOT, folder)
        if os.path.isdir(base):
            names += [f[:-4] for f in os.listdir(base) if f.endswith(".sql")]
    return sorted(names)
