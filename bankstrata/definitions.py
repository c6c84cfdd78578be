"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output.

Each query is stored in the `sql` directory of its job's package and reads the source tables by
name. The queries favour clarity over speed, and the tests compare every job's output with its
query. A `$name` placeholder expands to another definition as a subquery.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_definition(name: str) -> str:
    """Load the SQL definition `name` and expand its placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL definition is called {name!r}")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each `$name` in `statement` with the named definition as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )
