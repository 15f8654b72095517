"""Reference SQL that defines the expected results of the built-in queries.

Each statement is stored next to its query's module, in ``sql/<query name>.sql``. It is DuckDB SQL over the raw
tables and shares no logic with the Spark job, so tests can compare the two implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

# Common table expressions, such as the current orders, that every statement may use.
SHARED_VIEWS_PATH = Path(__file__).parent / "sources" / "sql" / "shared_views.sql"


def get_reference_sql(query: Callable[..., object]) -> str | None:
    """Return a query's reference SQL with the shared CTEs, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return f"{SHARED_VIEWS_PATH.read_text('utf-8')}\nSELECT * FROM (\n{path.read_text('utf-8')})"
