"""Last-match extraction of labelled values from free-text documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a query profile, in output order, each with the pattern whose
# first group is the value.  Values are at least one character and never
# cross a line end (LF or CRLF).
PROFILE_PATTERNS = {
    "query_id": r"Query \(id=([^\r\n]+?)\)",
    "session_id": r"Session ID: ([^\r\n]+)",
    "query_submitted": r"Query submitted: ([^\r\n]+?) \(",
    "planning_finished": r"Planning finished: ([^\r\n]+?) \(",
    "ready_to_start_on_backends": r"Ready to start on [0-9]+ backends: ([^\r\n]+?) \(",
    "first_row_fetched": r"First row fetched: ([^\r\n]+?) \(",
    "clientfetchwaittimer": r"ClientFetchWaitTimer: ([^\r\n]+)",
    "rowmaterializationtimer": r"RowMaterializationTimer: ([^\r\n]+)",
}


def last_match(text: Column, pattern: str) -> Column:
    """The first group of the last match of ``pattern`` in ``text``, or null."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))


def extract_last_matches(text: Column, patterns: dict[str, str]) -> list[Column]:
    return [last_match(text, p).alias(name) for name, p in patterns.items()]
