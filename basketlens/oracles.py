"""DuckDB reference queries, used to test the Spark jobs.

Each query is a ``.sql`` file beside the operator it checks. A first line
``-- uses: a b`` names shared fragments (CTE lists) that are put in front
of it, in that order; a line ``-- include: c`` is replaced by fragment ``c``. The queries read the delivered tables as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement stored as ``<name>.sql``."""
    text = _find(name).read_text()
    first = text.splitlines()[0] if text else ""
    parts = []
    if first.startswith("-- uses:"):
        for fragment in first.removeprefix("-- uses:").split():
            parts.append(_find(fragment).read_text())
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            lines.append(_find(line.removeprefix("-- include:").strip()).read_text())
        else:
            lines.append(line)
    parts.append("\n".join(lines))
    return "\n".join(parts)


def duckdb_connection(folder: str, tables=None):
    """An in-memory DuckDB connection with the Parquet tables of ``folder`` as views."""
    import duckdb

    names = tables or [
        "user_orders",
        "order_products__prior",
        "order_products__train",
        "products",
        "aisles",
        "departments",
    ]
    con = duckdb.connect()
    for name in names:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return con
