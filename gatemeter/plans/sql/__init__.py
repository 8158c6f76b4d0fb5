"""DuckDB SQL reference implementations of the named queries, written for clarity over scale.

Each ``<query>.sql`` file defines one query over views named after the input tables. A ``$name``
placeholder expands to the shared SQL fragment in ``parts/<name>.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL for each query that has a SQL file, keyed by query name."""
    return {
        name: expand_fragments(sql)
        for name, sql in _read_sql_files(files(__name__)).items()
    }


def expand_fragments(sql: str) -> str:
    """Recursively replace ``$name`` placeholders with the corresponding SQL fragments."""
    template = Template(sql)
    fragments = _read_sql_files(files(__name__) / "parts")
    return template.substitute(
        {name: expand_fragments(fragments[name]) for name in template.get_identifiers()}
    )


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sorted(directory.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
