"""Filling parameters into the reference SQL kept beside each query.

The SQL texts are DuckDB statements over the archive tables registered as views under their
own names; they state independently what a query returns and are used to check it.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_literal(value) -> str:
    """A SQL literal for a string, number, None or a list of strings."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, Iterable):
        return "[" + ", ".join(sql_literal(v) for v in value) + "]"
    raise TypeError(f"no SQL literal for {value!r}")


def render_sql(template: str, **params) -> str:
    """Substitute ``{name}`` placeholders with SQL literals."""
    return template.format(**{k: sql_literal(v) for k, v in params.items()})
