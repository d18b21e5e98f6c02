"""Reference SQL definitions of the relational results, in DuckDB's dialect.

Each package has one `sql/<result>.sql` per result expressible in SQL. A file references the raw tables and
other results by name. The definitions document the jobs, and the tests validate the Spark code against them.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:from|join)\s+(\w+)", re.IGNORECASE)


def find_definition_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the paths of all SQL definitions, keyed by result name."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {path.stem: path for folder in folders for path in folder.glob("*.sql")}


def build_definition_sql(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build a query for result `name` that reads only the raw tables, including its dependencies as CTEs."""
    definition_files = find_definition_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(result_name: str) -> None:
        sql = definition_files[result_name].read_text(encoding="utf-8").strip()
        for table in _TABLE_NAME.findall(sql):
            if table in definition_files and table not in ctes and table != result_name:
                add_cte(table)
        ctes[result_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{result_name} as (\n{sql}\n)" for result_name, sql in ctes.items()
    )
    return f"with {clauses}\nselect * from {name}"
