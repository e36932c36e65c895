"""DuckDB SQL reference implementations of the exact jobs, written for readability rather than scale.

Each file is named for what it computes and reads the input tables as views. A ``$name`` placeholder expands
to the query in ``name.sql``, wrapped in parentheses.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def load_query(name: str) -> str:
    """Load a query and recursively inline the subqueries it references."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
    return template.substitute(
        {
            subquery: f"(\n{load_query(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
