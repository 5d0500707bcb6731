"""The exact jobs, stated a second time in plain SQL for DuckDB, so that tests can compare the two.

Each `sql/<name>.sql` beside the jobs is one query over the input tables. It may also read any other
such file by name, as if that were a view.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("loafcast.plans", "loafcast.streaming")


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = [
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def list_definition_names() -> list[str]:
    """The names that have a definition."""
    return sorted(_load_sql_definitions())


def definition(name: str) -> str:
    """One self-contained query for `name`, with all definitions that it reads placed before it."""
    needs: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        read = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[current])
        needs[current] = [table for table in read if table in _load_sql_definitions()]
        pending += [table for table in needs[current] if table not in needs]
    views = [
        f"{view} AS MATERIALIZED (\n{_load_sql_definitions()[view]})"
        for view in TopologicalSorter(needs).static_order()
    ]
    return "WITH " + ",\n".join(views) + f"\nSELECT * FROM {name}"
