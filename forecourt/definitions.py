"""Reference SQL implementations of the plans and jobs.

The queries target DuckDB and favour clarity over speed; tests validate the Spark code against
them. Each is stored in a ``sql`` directory next to its code and reads the input tables by name.
``$name`` references the definition in ``name.sql``.
"""

import re
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$([a-z_]+)")


class SqlDefinitions:
    """SQL definitions loaded from the package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        package_dir = Path(__file__).parent
        files = (
            file for root in (package_dir, *extra_dirs) for file in root.rglob("*.sql")
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def steps(self, name: str) -> dict[str, str]:
        """Return the definition and all its dependencies, keyed by name, in topological order."""
        dependencies: dict[str, str] = {}
        for reference in _REFERENCE_PATTERN.findall(self._texts[name]):
            dependencies |= self.steps(reference)
        return dependencies | {name: _REFERENCE_PATTERN.sub(r"\1", self._texts[name])}

    def statement(self, name: str) -> str:
        """Render the definition as a self-contained query with its dependencies as CTEs."""
        ctes = (
            f"{step} AS MATERIALIZED (\n{sql})"
            for step, sql in self.steps(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
