"""Independent reference implementations of the jobs in plain SQL for DuckDB.

Each job's query is stored next to its module as ``<job>.sql`` and may use the definitions in ``terms.sql``.
The queries favour clarity over performance, assume the default parameters, and provide the
expected results for the tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_SQL_PATH = Path(__file__).with_name("terms.sql")


def build_plain_sql(job: Callable) -> str | None:
    """Return a self-contained query over the input tables, or ``None`` if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{_TERMS_SQL_PATH.read_text('utf-8')}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
