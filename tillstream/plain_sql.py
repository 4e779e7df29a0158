"""Reference DuckDB queries for the jobs' output, stored in the `sql` folder beside each job.

The queries favour readability over speed and share no code with the jobs, which are tested against
them. A query declares its dependencies in a `-- uses: name, name` line.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (
        package / "sql" for package in files("tillstream").iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            resolved for dep in deps for resolved in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a query with its dependencies as CTEs. Input tables must exist as same-named views."""
    cte_names = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
