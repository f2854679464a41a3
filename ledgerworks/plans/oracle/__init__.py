"""DuckDB SQL that states what some jobs return, used by the tests as an independent check.

Each file is written against the raw input tables (registered as views under
their names) in a different form from the Spark job. A ``-- uses: a, b`` line
makes the named files available as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    m = re.search(r"^-- uses: (.+)$", text, re.M)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def oracle(name: str) -> str:
    """Self-contained SQL for ``name``: its dependencies become leading CTEs."""
    main = _text(name)
    deps = _dependencies(name, [])
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    body = re.sub(r"^\s*(--[^\n]*\n)*\s*", "", main, count=1)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
