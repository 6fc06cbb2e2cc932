"""Reference SQL definitions of the queries, in DuckDB's dialect, over tables named after the Parquet files.

The definitions specify each query's expected result and favour clarity over scalability. The tests compare each
Spark job against its definition, which is stored as ``sql/<name>.sql`` in the query function's package.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# CTEs available to every definition.
_SHARED_RELATIONS = (
    ("tallymart.warehouse", "star_relations"),
    ("tallymart.sources", "csv_relations"),
)


def with_shared_relations(statement: str) -> str:
    """Wrap ``statement`` with the shared CTEs, such as ``sales``, ``customers`` and ``csv_rows``."""
    ctes = ",\n".join(
        (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
        for package, name in _SHARED_RELATIONS
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{statement})"


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has none, e.g. because its result is approximate."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )
