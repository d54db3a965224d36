"""DuckDB SQL stating what some queries return, used to test them against a second engine.

Each ``<name>.sql`` file beside this module is the reference for the query of that name,
written over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every .sql file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
