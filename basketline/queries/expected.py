"""Independent DuckDB reference SQL for the queries, run against views named after the tables."""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files("basketline.queries") / "sql"


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding `$name` placeholders into subqueries."""
    query_path = _SQL_FOLDER / f"{name}.sql"
    shared_path = _SQL_FOLDER / "shared" / f"{name}.sql"
    template = Template(
        (query_path if query_path.is_file() else shared_path).read_text(
            encoding="utf-8"
        )
    )
    subqueries = {
        placeholder: f"(\n{load_expected_sql(placeholder)})"
        for placeholder in template.get_identifiers()
    }
    return template.substitute(subqueries)
