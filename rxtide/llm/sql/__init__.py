"""DuckDB SQL reference implementations of the corpus jobs. Queries read from views named after the input tables."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
