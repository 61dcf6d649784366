"""DuckDB reference SQL that defines the expected result of each query.

Each file in ``sql/`` is named after its result, and other files can select from it by that name.
The macro ``@name(column)`` expands to the expression in ``sql/scalar/name.sql``. The tests compare
every query with its reference SQL.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


class Statements:
    """Registry of SQL statements loaded from this package and any additional folders."""

    def __init__(self, *folders: Path):
        files = [
            *_SQL_DIR.glob("*.sql"),
            *(file for folder in folders for file in folder.rglob("*.sql")),
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a self-contained query over the input tables, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            referenced_tables = re.findall(
                r"\b(?:FROM|JOIN) (\w+)", self._texts[current]
            )
            dependencies[current] = sorted(set(referenced_tables) & set(self._texts))
            pending += [
                dependency
                for dependency in dependencies[current]
                if dependency not in dependencies
            ]
        ctes = (
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return _expand_macros(f"WITH {', '.join(ctes)}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    def render_macro(match: re.Match) -> str:
        template = (_SQL_DIR / "scalar" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"({_expand_macros(template.replace('$value', match[2]))})"

    return re.sub(r"@(\w+)\(([\w.]*)\)", render_macro, sql)
