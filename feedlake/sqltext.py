"""Quoting values and names that are pasted into SQL statements."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A single-quoted SQL string literal (quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    """A back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"
