"""DuckDB SQL reference implementations for cross-checking job results.

Each `<name>.sql` is stored next to the code it mirrors. It references landed tables by name,
and can reference other statements the same way.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_statement(name: str) -> str:
    """Return the named statement with all referenced statements inlined as subqueries.

    An inlined statement can see the CTEs of the enclosing statement, so defining a CTE that
    shadows a landed table runs the same logic on different rows.
    """

    def inline_reference(match: re.Match[str]) -> str:
        keyword, table = match.groups()
        return (
            f"{keyword} (\n{render_statement(table)})"
            if table in sql_files()
            else match.group()
        )

    return re.sub(
        r"\b(FROM|JOIN) (\w+)",
        inline_reference,
        sql_files()[name].read_text(encoding="utf-8"),
    )
