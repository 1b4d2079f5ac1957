"""The rail tables and the reports built on them, as DataFrame functions.

Beside the modules lie ``*.sql`` files: plain SQL over the input tables
(registered as views under their names) stating what a query returns, used
to check the DataFrame plans against an independent engine. Steps that
several of them need stand once, in ``clauses/``. A file names the steps and
queries it reads in its first line, ``-- with: name, name``.
"""

from __future__ import annotations

from pathlib import Path

_USES = "-- with: "


def _clauses(name: str, texts: dict[str, str], found: dict[str, str]) -> str:
    """The SQL of ``name`` without its first line; what it reads is added to ``found``, in order of need."""
    text = texts[name]
    if text.startswith(_USES):
        first, text = text.split("\n", 1)
        for used in first.removeprefix(_USES).split(", "):
            if used not in found:
                found[used] = _clauses(used, texts, found)
    return text.strip()


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``<name>.sql`` beside these modules."""
    here = Path(__file__).parent
    queries = {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
    texts = queries | {p.stem: p.read_text() for p in here.glob("clauses/*.sql")}
    result = {}
    for name in queries:
        steps: dict[str, str] = {}
        text = _clauses(name, texts, steps)
        if steps:
            opening = ",\n".join(f"{step} AS (\n{sql}\n)" for step, sql in steps.items())
            text = f"WITH {opening}\nSELECT * FROM (\n{text}\n)"
        result[name] = text + "\n"
    return result
