"""Independent DuckDB SQL reference implementations of corpus queries over a `documents` view."""

from importlib.resources import files

_SQL_DIR = files("basketline.llm") / "sql"

DUPLICATE_GROUPS_SQL = (_SQL_DIR / "duplicate_groups.sql").read_text(encoding="utf-8")
REPEATED_WORDS_SQL = (_SQL_DIR / "repeated_words.sql").read_text(encoding="utf-8")
