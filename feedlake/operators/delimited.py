"""Parsing delimited log lines into fixed columns with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def delimited_fields(line: Column, names: list[str], sep: str) -> Column:
    """A struct of string fields parsed from ``line`` split at ``sep``.

    A field starting with a double quote runs to its closing quote, which may
    enclose separators; a doubled quote stands for one.  Missing fields are
    null, extra ones dropped, empty ones null; values are otherwise kept as
    they are, spaces included.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv(line, schema, options)


def comma_tab_line(line: Column) -> Column:
    """Commas become tabs, inside quotes too, so comma and tab files parse alike."""
    return F.translate(line, ",", "\t")


def space_line(line: Column) -> Column:
    """Commas become spaces, white-space runs collapse to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.translate(line, ",", " "), r"\s+", " "))


def field_count(line: Column, seps: str = ",\t") -> Column:
    """Number of fields split at any of ``seps``; a field that starts with a double quote may hold them."""
    unquoted = F.regexp_replace(line, rf'(^|[{seps}])"(?:[^"]|"")*+"', "$1x")
    return F.size(F.split(unquoted, f"[{seps}]", -1))


def positional_fields(line: Column, width: int, sep: str = "\t") -> Column:
    """A struct of ``width`` anonymous string fields ``_c0.._c{width-1}`` parsed from ``line``."""
    return delimited_fields(line, [f"_c{i}" for i in range(width)], sep)


def head_lines(body: Column, n: int) -> Column:
    """The first ``n`` lines of a text body (split at LF or CRLF), as an array, for posexplode."""
    return F.slice(F.split(body, "\r?\n"), 1, n)


def collapse_whitespace(line: Column) -> Column:
    """Commas to spaces, white-space runs to one space, ends trimmed (same as ``space_line``)."""
    return space_line(line)


def normalize_delimiters(line: Column, old: str = ",", new: str = "\t") -> Column:
    """Replace every ``old`` character by ``new``, quotes included."""
    return F.translate(line, old, new)
