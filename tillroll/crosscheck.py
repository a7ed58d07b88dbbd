"""Reference DuckDB SQL for cross-checking query results on small datasets.

Each statement is stored in the ``sql`` folder of the package that defines its query. A statement
may include another one as ``${name}``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_crosscheck_names() -> set[str]:
    """Return the names of all SQL statements, including those used only as includes."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_crosscheck_sql(name: str) -> str:
    """Load the SQL for ``name`` and expand its includes. It reads views named after the tables."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name}")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_crosscheck_sql(match[1]), sql)
