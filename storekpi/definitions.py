"""Reference SQL definitions of the queries, for documentation and cross-checking results.

Each definition is a `.sql` file next to its query's module. It runs on DuckDB against views named
after the source tables, assumes the default rules and parameters, and favours readability over
performance. A `$name` placeholder expands to the contents of `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and fitted models have none."""
    return name in _find_sql_files()


def definition_sql(name: str) -> str:
    """Return the fully expanded SQL for the named query."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its SQL definition."""
    template = Template(sql)
    return template.substitute(
        {name: definition_sql(name) for name in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
