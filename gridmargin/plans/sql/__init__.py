"""Reference implementations of the queries in plain DuckDB SQL.

Tests compare each query against the SQL file of the same name. The statements expect a data
folder's tables to be registered as views, use the CTEs in `_shared.sql`, and return timezone-naive
UTC timestamps. They favour readability over scalability.
"""

from importlib.resources import files


def build_shared_ctes() -> str:
    """Return the `WITH` clause prepended to every statement."""
    return (files(__name__) / "_shared.sql").read_text("utf-8")


def load_statements() -> dict[str, str]:
    """Return a mapping of query names to self-contained SQL statements."""
    shared_ctes = build_shared_ctes()
    return {
        entry.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{entry.read_text('utf-8')})"
        for entry in sorted(files(__name__).iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    }
