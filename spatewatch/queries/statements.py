"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

The files in ``sql/`` expect the input tables as views. A ``${name}`` placeholder includes another SQL file.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{render_statement(match[1])}\n", template
    )
