"""Text functions: statement fingerprints and word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def statement_fingerprint(statement: Column) -> Column:
    """The shape of a SQL statement with comments dropped and literals masked.

    Comments go first, then quoted strings and numbers become ``?``; the text
    is lower-cased, white space collapsed, and lists of masked values folded
    to ``(?)``, so case, spacing and literal values never change the result.
    """
    s = F.regexp_replace(statement, r"(?s)/\*.*?\*/", "")
    s = F.regexp_replace(s, r"--[^\n]*", "")
    s = F.regexp_replace(s, r"'(?:[^']|'')*+'", "?")
    s = F.regexp_replace(s, r"(?<![\p{L}0-9_])[0-9]+(?:\.[0-9]+)?", "?")
    s = F.lower(s)
    s = F.trim(F.regexp_replace(s, r"(?U)\s+", " "))
    return F.regexp_replace(s, r"\([ ,]*\?[?, ]*\)", "(?)")
