"""Load the reference SQL stored alongside the queries, used to validate them with DuckDB."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named statement with its dependencies inlined, so it reads only input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend a CTE for each named statement that the SQL references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for name in _TABLE_REF_PATTERN.findall(query):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_ctes(sql)
    if not ctes:
        return sql
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})"
