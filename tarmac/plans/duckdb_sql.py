"""DuckDB SQL stating what each catalog job returns, used to test the Spark plans.

Each ``sql/{name}.sql`` file reads the job's input tables as views named after
them (``flights``, ``raw_files``, ``raw_lines``) and uses the same default
parameters as the catalog function of that name.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    folder = resources.files("tarmac.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
