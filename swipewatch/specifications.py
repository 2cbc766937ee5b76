"""Reference SQL specifications for the jobs.

Each ``.sql`` file is stored next to its job and defines the expected result in DuckDB SQL, written for clarity
rather than scale. The files document the jobs, and the tests validate job output against them.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_specification(name: str) -> str:
    """Load ``<name>.sql``, a query over the input tables, inlining each ``{{other}}`` file as a subquery."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no specification named {name}")
    return _INCLUDE.sub(
        lambda match: f"(\n{load_specification(match[1])})",
        path.read_text(encoding="utf-8"),
    )
