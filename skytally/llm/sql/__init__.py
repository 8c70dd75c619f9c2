"""Independent DuckDB SQL implementations of the corpus queries, used as references in tests."""

from importlib.resources import files


def load_duckdb_sql(name: str) -> str:
    """Load the statement in ``<name>.sql``, which references the corpus tables by name."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
