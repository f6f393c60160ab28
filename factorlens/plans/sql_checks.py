"""SQL (DuckDB dialect) stating what several jobs compute, as independent checks.

Each ``<job>.sql`` file beside the jobs module answers that job directly from the landed
tables, registered as views under their table names.  A file whose first line is
``-- uses: a, b`` builds on the statements of jobs ``a`` and ``b``: they are placed in
front of it as common table expressions of those names.  The test suite runs the
statements in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$")


def _raw() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    m = _USES.match(first)
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _expand(name: str, raw: dict[str, str], done: dict[str, str]) -> str:
    if name in done:
        return done[name]
    done[name] = compose(raw[name], raw)
    return done[name]


def compose(text: str, raw: dict[str, str] | None = None) -> str:
    """A complete statement from ``text``, with the statements it names on a leading
    ``-- uses:`` line (taken from ``raw``, by default this package's) placed in front of it
    as common table expressions."""
    if raw is None:
        raw = _raw()
    needed: list[str] = []
    for dep in _uses(text):
        for inner in _closure(dep, raw):
            if inner not in needed:
                needed.append(inner)
    if not needed:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_strip_uses(raw[d])}\n)" for d in needed)
    body = _strip_uses(text).lstrip()
    lead = re.match(r"(?is)^((?:--[^\n]*\n\s*)*)WITH(\s+RECURSIVE)?\s", body)
    if lead:
        rest = body[lead.end():]
        sql = f"{lead.group(1)}WITH RECURSIVE {ctes},\n{rest}"
    else:
        sql = f"WITH RECURSIVE {ctes}\n{body}"
    return sql


def _closure(name: str, raw: dict[str, str]) -> list[str]:
    order: list[str] = []
    for dep in _uses(raw[name]):
        for inner in _closure(dep, raw):
            if inner not in order:
                order.append(inner)
    order.append(name)
    return order


def _strip_uses(text: str) -> str:
    lines = text.lstrip().splitlines()
    return "\n".join(lines[1:]) if lines and _USES.match(lines[0]) else text


def sql_checks() -> dict[str, str]:
    """Job name -> a complete DuckDB statement of the same result."""
    raw = _raw()
    done: dict[str, str] = {}
    return {name: _expand(name, raw, done) for name in sorted(raw)}
