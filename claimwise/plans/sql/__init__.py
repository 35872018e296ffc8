"""DuckDB SQL stating what the named queries return, one ``<query>.sql`` file each.

The SQL reads the input tables as views under their own names; tests run it
in DuckDB and compare with the Spark result.  ``{{query}}`` in a file stands
for the SQL of that query, and ``{{query 2021-01-01 2021-12-31}}`` for the
same over the claim lines of another scoring period.
"""

from __future__ import annotations

import re
from importlib import resources

# First and last day of the scoring period in the files.
PERIOD = ("DATE '2021-06-01'", "DATE '2022-05-31'")
_INSERT = re.compile(r"\{\{(\w+)(?: ([\d-]+) ([\d-]+))?\}\}")


def reference_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    files = {e.name[:-4]: e.read_text() for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")}

    def inserted(match: re.Match) -> str:
        name, start, end = match.groups()
        sql = filled(files[name])
        if start:
            for old, new in zip(PERIOD, (start, end)):
                sql = sql.replace(old, f"DATE '{new}'")
            sql = (f"WITH claim_lines AS (SELECT * FROM main.claim_lines WHERE srv_start_dt BETWEEN DATE '{start}' "
                   f"AND DATE '{end}') SELECT * FROM ({sql})")
        return f"({sql})"

    def filled(sql: str) -> str:
        return _INSERT.sub(inserted, sql)

    return {name: filled(sql) for name, sql in files.items()}
