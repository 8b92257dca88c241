"""Reference implementations of the jobs in DuckDB SQL, run against views named after the input tables.

The tests compare each job with the statement of the same name. In a statement, ``{{name}}`` includes another statement
or a fragment from ``shared``, and ``{{name(x; y)}}`` includes a fragment with ``$1`` and ``$2`` substituted.
"""

import re
from importlib.resources import files

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str, *arguments: str) -> str:
    """Render a SQL statement or fragment, substituting arguments and recursively expanding includes."""
    path = f"{name}.sql" if name in names() else f"shared/{name}.sql"
    sql = files(__name__).joinpath(path).read_text(encoding="utf-8").strip()
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", f"({argument.strip()})")
    return INCLUDE_PATTERN.sub(
        lambda match: f"({render_statement(match[1], *(match[2] or '').split(';'))})",
        sql,
    )
