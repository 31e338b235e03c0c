"""Load the reference SQL for each query from the `sql/` directory next to its implementation.

The statements target DuckDB and favour clarity over scalability; the tests compare the Spark jobs
against them. A `${name}` placeholder expands to the file of that name as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
