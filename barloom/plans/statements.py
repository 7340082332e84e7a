"""Reference DuckDB SQL that defines each job's expected output, used to verify the Spark plans.

A statement reads the input tables by name, and can include another as a subquery with ``{{name}}``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_statement(name: str, **tables: str) -> str:
    """Load the named SQL and expand its includes. ``tables`` overrides includes with table names."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

    def resolve_include(match: re.Match) -> str:
        return tables.get(match[1]) or f"(\n{load_statement(match[1], **tables)})"

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, template)


def has_statement(name: str) -> bool:
    """Return whether the named SQL file exists. Approximate jobs and fitted models have none."""
    return (_SQL_DIR / f"{name}.sql").exists()
