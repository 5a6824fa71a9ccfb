"""Plain DuckDB statements of what the queries return, against which they are tested.

They are written for clarity rather than scale. ``${name}`` includes another file. The files in
``parts`` are shared pieces; each says which names it expects from the statement around it.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The complete SQL of a query or part."""
    return expand_includes(
        next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    )


def expand_includes(text: str) -> str:
    """Fill in the files that a piece of SQL includes."""
    template = Template(text)
    return template.substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    )
