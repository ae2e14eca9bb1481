"""Reference SQL for the jobs, which the tests run in DuckDB and compare with Spark's output.

Each query is a .sql file next to the code it describes. It may select from the input tables
and from the queries declared in its ``-- uses:`` line. The files are not installed with the package.
"""

import re
from functools import cache
from pathlib import Path

from offerprep.functions.text import NULL_WORDS, WHITE_SPACE

_CONSTANTS = {
    "$WHITE_SPACE": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    + ")",
    "$NULL_WORDS": "(" + ", ".join(f"'{word}'" for word in NULL_WORDS) + ")",
}


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return substitute_constants(
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    )


def substitute_constants(query: str) -> str:
    """Replace the $WHITE_SPACE and $NULL_WORDS placeholders with their SQL expressions."""
    for placeholder, value in _CONSTANTS.items():
        query = query.replace(placeholder, value)
    return query
