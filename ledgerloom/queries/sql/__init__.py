"""What the queries compute, stated a second time in DuckDB's SQL, for the tests to compare them with.

The statements follow the rules in the plainest way, with no regard for scale. Each file is one SELECT
over a data set's tables. It may also read other files' results, by their names.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """The results that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The self-contained statement for one result."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(select: str) -> str:
    """Put the definitions of all results that a SELECT reads in front of it."""
    definitions: dict[str, str] = {}
    known = set(names())

    def define_sources(text: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if source in known and source not in definitions:
                define_sources(_read_sql_file(source))
                definitions[source] = (
                    f"{source} AS MATERIALIZED (\n{_read_sql_file(source)})"
                )

    define_sources(select)
    return (
        "WITH " + ",\n".join(definitions.values()) + f"\nSELECT * FROM (\n{select})"
        if definitions
        else select
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
