"""DuckDB reference queries for the job results.

The ``.sql`` file next to each job defines its result as simply as possible, without regard to
scalability. The tests compare the two. A query can select from another query by name, and can call
the macros in ``functions/*.sql`` as ``$name(column)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACROS_DIR = _PACKAGE_DIR / "functions"


def load_sql_statements() -> dict[str, str]:
    """Return each query by name, with its dependencies as CTEs so it needs only input tables."""
    queries = {
        path.stem: _expand_macros(path.read_text("utf-8"))
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path.parent != _MACROS_DIR
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = [
            ref
            for ref in re.findall(r"(?:FROM|JOIN) (\w+)", queries[name])
            if ref in queries
        ]
        return [dep for source in sources for dep in resolve_dependencies(source)] + [
            name
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{dep} AS (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match[str]) -> str:
        body = (_MACROS_DIR / f"{match[1]}.sql").read_text("utf-8")
        body = re.sub(r"(?m)^--.*", "", body).strip().replace("$1", match[2])
        return f"({_expand_macros(body)})"

    return re.sub(r"\$(\w+)\(([\w.]+)\)", expand_call, sql)
