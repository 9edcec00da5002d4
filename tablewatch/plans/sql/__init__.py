"""SQL that states the result of each query that plain SQL can state.

Each ``<query>.sql`` file here computes what the query of that name returns,
over the input tables registered as views under their own names, with the
jobs' fixed run parameters written in as literals. The tests run it in
DuckDB and compare it with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
