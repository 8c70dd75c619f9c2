"""The few SQL constructs that are generated from tables of values."""

from collections.abc import Iterable, Mapping


def case_when_sql(cases: Iterable[tuple[str, str]], default: str | None = None) -> str:
    """The label of the first ``(condition, label)`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for condition, label in cases
    )
    return (
        f"CASE {branches} ELSE '{default}' END" if default else f"CASE {branches} END"
    )


def struct_sql(fields: Iterable[str] | Mapping[str, str]) -> str:
    """A struct of columns, or of expressions by field name."""
    if isinstance(fields, Mapping):
        fields = (f"{value} AS {name}" for name, value in fields.items())
    return f"struct({', '.join(fields)})"


def array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def let(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` stands for a costly ``value`` that is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_size_sql(items: str) -> str:
    """The length of a list, where a null list is empty."""
    return f"coalesce(array_size({items}), 0)"
