"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from importlib import resources


def load_corpus_sql(name: str) -> str:
    """Load the statement in `<name>.sql`, which queries views named after the tables."""
    return (resources.files("beatledger.llm") / f"{name}.sql").read_text("utf-8")
