"""DuckDB reference queries that define each job's expected output in the tests.

Each query is a ``.sql`` file next to its job. A ``${name}`` placeholder inlines another query as a subquery.
"""

import re
from collections.abc import Mapping
from pathlib import Path

STATEMENT_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str, sql_files: Mapping[str, Path] = STATEMENT_FILES) -> str:
    """Load a query and recursively expand its placeholders, so that it references only the input tables."""
    sql = sql_files[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1], sql_files)})", sql
    )
