"""Reference DuckDB queries that specify each job's expected output. They are not designed to scale.

The queries live in the ``sql`` directory next to the code they describe, and the tests compare the results of both.
A ``{{name}}`` placeholder expands to the query of that name, as a subquery.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SPEC_FILES


def load_spec_sql(name: str) -> str:
    """Return the query with all placeholders expanded. It references the input tables by name."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_spec_sql(match[1])})",
        _SPEC_FILES[name].read_text(),
    )
