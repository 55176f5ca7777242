"""DuckDB SQL reference implementations of the queries, run against the dataset's tables.

The statements are used to test the Spark jobs and favour clarity over scalability. Each file in
`sql/` holds one query; a `${name}` placeholder expands to the contents of `sql/parts/name.sql`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load each `.sql` file in `sql_dir` with its includes expanded, keyed by query name."""
    return {path.stem: _expand_includes(path) for path in sorted(sql_dir.glob("*.sql"))}


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_includes(SQL_DIR / "parts" / f"{match[1]}.sql"),
        text,
    )
