"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each subpackage's ``sql/<name>.sql`` file defines one query's expected result, favoring clarity over
performance. The tests run them against the input tables as an independent check of the Spark jobs.
A ``$other`` placeholder expands to ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Models, sketches and file readers have none."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{statement(match[1])})", sql)
