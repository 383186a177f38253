"""Reference SQL specifications of the query results.

Most queries have a ``<name>.sql`` file next to their code. It returns the same rows without any
optimization, using all-pairs joins and whole-session windows where needed, and is meant for DuckDB
on small tables registered under their own names. The tests compare the Spark jobs against it.

A statement may use the shared relations in ``plans/entities.sql``, and the ``$miles`` placeholder
for the haversine distance between two rows aliased ``a`` and ``b``.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent

_HAVERSINE_SQL = (
    "pow(sin(radians(b.lat - a.lat) / 2), 2)"
    " + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)"
)
_MILES_SQL = f"(asin(sqrt(if({_HAVERSINE_SQL} > 1, 1, {_HAVERSINE_SQL}))) * 12742017.6::DOUBLE / 1609)"


def list_specified_queries() -> list[str]:
    """Return the names of the queries that have a SQL specification."""
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path.stem != "entities"
    )


def load_specification(query_name: str) -> str:
    """Load a query's SQL specification, including the shared relations."""
    (path,) = _PACKAGE_DIR.rglob(f"{query_name}.sql")
    return with_shared_relations(path.read_text(encoding="utf-8"))


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relations and expand ``$miles`` to make a statement self-contained."""
    shared_sql = (_PACKAGE_DIR / "plans" / "entities.sql").read_text(encoding="utf-8")
    return Template(f"{shared_sql}SELECT * FROM (\n{statement}\n)").safe_substitute(
        miles=_MILES_SQL
    )
