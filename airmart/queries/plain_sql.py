"""Reference implementations of the queries in DuckDB SQL, independent of their Spark plans.

`sql/<query>.sql` reads views named after the input tables. A `$name` placeholder expands to `sql/<name>.sql`.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_plain_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Queries with estimated or sampled results do not."""
    return _sql_file(name).is_file()


def load_plain_sql(name: str) -> str:
    """Load a query's reference SQL with all placeholders expanded."""
    return expand_subqueries(_sql_file(name).read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each `$name` placeholder with the matching SQL file's contents as a subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"({load_plain_sql(match[1])})", statement
    )


def _sql_file(name: str) -> Traversable:
    return files(__package__).joinpath("sql", f"{name}.sql")
