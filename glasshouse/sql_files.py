"""Load the DuckDB reference queries, which are stored next to the jobs and define each job's expected output.

A file can reference other files as tables by declaring them in a `-- uses: name, name` line. The
`$white_space` placeholder expands to the characters removed when stripping whitespace.
"""

from __future__ import annotations

import re
from pathlib import Path

from glasshouse.functions.text import WHITESPACE

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Return the query in `<name>.sql`, with its dependencies inlined as common table expressions."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in statements.items()
    )
    whitespace_expr = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("$white_space", whitespace_expr)


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    [path] = _PACKAGE_DIR.rglob(f"{name}.sql")
    statement = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in line.split(","):
            _collect_statements(dependency.strip(), statements)
    statements[name] = statement
