"""Reference DuckDB SQL statements that define the expected query results.

Each package keeps them in its `sql` folder. They are written for clarity rather than speed,
and the tests validate the Spark results against them.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the statement in `name`.sql and expand its includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace every `${name}` in `sql` with the statement of that name."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql)
