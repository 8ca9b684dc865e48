"""Reference SQL for the jobs, run in DuckDB against views named after the input tables.

The queries are stored in each package's ``sql`` directory, favor clarity over performance, and provide the
expected results for the Spark job tests. ``${name}`` includes another query, and ``${name:column}`` includes an
expression with ``$value`` replaced by that column.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([$\w]+))?\}")


def spec_names() -> list[str]:
    return sorted(_SPEC_FILES)


def sql_spec(name: str) -> str:
    """Return the SQL for the spec ``name``, with all includes expanded."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{sql_spec(match[1]).replace('$value', match[2] or '')})"

    return _INCLUDE_PATTERN.sub(
        expand_include, _SPEC_FILES[name].read_text(encoding="utf-8")
    )
