"""Expected results in DuckDB SQL, one file per query, used as tests of the Spark plans.

Each file is a final SELECT over the common table expressions of ``trip_views.sql``
(the pipeline over one load, written independently in SQL). The tables are views under
their landed names: ``yellow_tripdata``, ``green_tripdata``, ``fhv_tripdata``,
``taxi_zone_lookup`` and ``events``.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "trip_views.sql"
    )


def with_views(body: str) -> str:
    """``body`` (a SELECT, or a WITH list and a SELECT) preceded by the shared views."""
    views = "\n".join(line for line in _text("trip_views").splitlines() if not line.startswith("--"))
    if body.lstrip().upper().startswith("WITH "):
        # The query has views of its own: join both WITH lists.
        return f"{views},\n{body.lstrip()[5:]}"
    return f"{views}\n{body}"


def reference_sql(name: str) -> str:
    """The complete reference SQL of a query: the shared views and its final SELECT."""
    return with_views("\n".join(line for line in _text(name).splitlines() if not line.startswith("--")))
