"""Independent SQL statements of what the jobs compute, for cross-checking them.

Some jobs have a plain-SQL statement of their result, kept as `<name>.sql` beside
the job's code.  They are written in DuckDB's dialect over the raw tables, which
the caller registers as views under their own names.  A statement may build on
others, named on a `-- needs:` line; `reference_sql` inlines those as CTEs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def _body(name: str) -> str:
    return _files()[name].read_text()


def _needs(name: str) -> list[str]:
    m = re.search(r"^-- needs:(.*)$", _body(name), flags=re.M)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def reference_sql(name: str) -> str:
    """The full statement for `name`, with the statements it builds on inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes},\n_result AS (\n{_body(name)}\n)\nSELECT * FROM _result"
