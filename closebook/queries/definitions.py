"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale."""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


class SqlDefinitions:
    """A registry of the ``.sql`` files in this package and any extra folders, keyed by file stem.

    A ``{name}`` placeholder in a file expands to the named definition as a subquery.
    """

    def __init__(self, *extra_folders: Path) -> None:
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return the SQL for ``name`` with all placeholders expanded. It expects views named after the tables."""
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{self.statement(match[1])})", self._texts[name]
        )
