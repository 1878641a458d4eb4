"""DuckDB SQL reference implementations of the library's queries, used in tests.

Each package has one file per query in its `sql` directory. A file contains a single query over the
input tables and any dependencies declared in its `-- uses:` lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from string import Template

from tallystar.functions.text import WHITE_SPACE

SQL_FILES: Mapping[str, Path] = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def build_query(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a query with its dependencies as CTEs. `extra_files` extend or override `SQL_FILES`."""
    files = {**SQL_FILES, **{path.stem: path for path in extra_files}}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes.setdefault(
            cte_name, Template(sql).safe_substitute(spaces=f"'{WHITE_SPACE}'")
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
