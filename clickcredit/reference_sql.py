"""Reference SQL statements that state what a query returns, for checking the Spark jobs.

Each query's statement is a ``<name>.sql`` file beside the code that computes it.
A file may read other statements by name; its first line then lists them
(``-- needs: a, b``). ``statement(name)`` inlines those as common table
expressions, so the result runs on its own over the four input tables
registered as views under their names (for example in DuckDB).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_NEEDS = "-- needs:"


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(_files())


def text(name: str) -> str:
    """The statement body of ``name`` as written in its file."""
    return _files()[name].read_text()


def needs(name: str) -> list[str]:
    first = text(name).splitlines()[0].strip() if text(name).strip() else ""
    if not first.startswith(_NEEDS):
        return []
    return [n.strip() for n in first[len(_NEEDS) :].split(",") if n.strip()]


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
    seen.setdefault(name, None)


def statement(name: str) -> str:
    """A standalone statement for ``name`` with its dependencies inlined."""
    order: dict[str, None] = {}
    _order(name, order)
    deps = [n for n in order if n != name]
    body = _strip_needs(text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_needs(text(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}"


def _strip_needs(sql: str) -> str:
    lines = sql.strip().splitlines()
    if lines and lines[0].startswith(_NEEDS):
        lines = lines[1:]
    return "\n".join(lines).rstrip().rstrip(";")
