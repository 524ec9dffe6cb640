"""Reference SQL queries that define each job's output, run in DuckDB over views named after the sources.

``NAME.sql`` is stored next to the job ``NAME``. It is written for clarity rather than scale, and the tests
compare the job's output against it. A query may select from another query by name.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

# Text-parsing SQL fragments shared across queries.
_CONSTANTS = {
    "BLANKS": "(' ' || chr(9) || chr(10) || chr(13))",
    "NUMBER": r"'^[ \t\r\n]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*$'",
}
# The known(column) macro converts NaN to null. It casts through VARCHAR because DuckDB relies on Parquet
# statistics, which exclude NaN, and would optimise away a direct check.
_KNOWN_MACRO_PATTERN = re.compile(r"\bknown\((\w+|COLUMNS\('[^']*'\))\)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the jobs package and ``extra_dirs``, keyed by query name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }


def render_sql(name: str, *extra_dirs: Path) -> str:
    """Render a self-contained query, inlining its dependencies as common table expressions."""
    sql_files = find_sql_files(*extra_dirs)
    queries = {}

    def add_query(query_name: str) -> None:
        sql = Template(
            sql_files[query_name].read_text(encoding="utf-8")
        ).safe_substitute(_CONSTANTS)
        sql = _KNOWN_MACRO_PATTERN.sub(r"nullif(\1::VARCHAR::DOUBLE, 'NaN')", sql)
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in queries:
                add_query(dependency)
        queries[query_name] = sql

    add_query(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
