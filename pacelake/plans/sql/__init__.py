"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables. Tests compare them with the jobs.

The statements favour readability over performance and can reference each other by file name. A leading
`-- Read with <statement> as <table>.` directive substitutes the named statement for that table, both in the file
itself and in all its dependencies.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def resolve_dependencies(query: str) -> str:
    """Prepend the statements that `query` depends on as CTEs, so that it needs only the raw tables."""
    statement_names, dependencies = names(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statement_names and name not in dependencies:
                dependency_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"result": query}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def load_statement(name: str) -> str:
    """Load a statement with its dependencies resolved and any table substitution applied."""
    query = resolve_dependencies(f"SELECT * FROM {name}\n")
    if directive := re.match(
        r"-- Read with (\w+) as (\w+)\.",
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"),
    ):
        return f"WITH {directive[2]} AS ({load_statement(directive[1])})\nSELECT * FROM ({query})"
    return query
