"""DuckDB statements that state what some jobs return, kept beside the jobs.

Each ``<name>.sql`` file next to a job module computes that job's result
from the raw feed tables registered as views under their own names.  A file
whose first line is ``-- reads: a, b`` selects from the results of the
statements ``a`` and ``b``, which are prefixed as common table expressions
(each once, in dependency order).  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent / "plans"
_READS = "-- reads: "


def _split(name: str) -> tuple[list[str], str]:
    text = (_PLANS / f"{name}.sql").read_text()
    lines = text.splitlines()
    if lines and lines[0].startswith(_READS):
        deps = [d.strip() for d in lines[0][len(_READS):].split(",") if d.strip()]
        return deps, "\n".join(lines[1:]).lstrip()
    return [], text


def _ordered(name: str, seen: list[str]) -> None:
    deps, _ = _split(name)
    for d in deps:
        if d not in seen:
            _ordered(d, seen)
            seen.append(d)


def reference_sql(name: str) -> str:
    deps, body = _split(name)
    if not deps:
        return body
    order: list[str] = []
    _ordered(name, order)
    ctes = ",\n".join(f"{d} AS (\n{_split(d)[1]}\n)" for d in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _PLANS.glob("*.sql"))
