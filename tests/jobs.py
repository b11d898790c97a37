"""The jobs that have a DuckDB statement, by name, for the comparison tests."""

from __future__ import annotations


def _collect(*modules) -> dict:
    out = {}
    for m in modules:
        for attr in dir(m):
            if attr.startswith("run_"):
                out[attr[len("run_"):]] = getattr(m, attr)
    return out
