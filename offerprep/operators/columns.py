"""Track display headers separately from Spark column names.

User-supplied headers may differ only in case ('Notes' and 'notes') or collide with a job's own
columns, and Spark cannot distinguish either. Column names therefore only need to be unique: a renamed
column stores its original header in its metadata, which Parquet preserves. Spreadsheets show the header.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from offerprep.functions.text import column

_HEADER_METADATA_KEY = "header"


def get_column_headers(df: DataFrame) -> dict[str, str]:
    """Return a mapping from column name to display header."""
    return {
        field.name: field.metadata.get(_HEADER_METADATA_KEY, field.name)
        for field in df.schema
    }


def alias_with_header(col: Column, name: str, header: str) -> Column:
    return col.alias(
        name, metadata={} if header == name else {_HEADER_METADATA_KEY: header}
    )


def make_unique_name(candidate: str, reserved_names: Iterable[str]) -> str:
    """Return ``candidate``, adding a positional suffix if it collides case-insensitively with a reserved name.

    Names with a leading underscore are prefixed with '#', since operators use them for internal columns.
    """
    candidate, used_names = (
        f"#{candidate}" if candidate.startswith("_") else candidate
    ), [name.lower() for name in reserved_names]
    return (
        make_unique_name(f"{candidate} #{len(used_names) + 1}", used_names)
        if candidate.lower() in used_names
        else candidate
    )


def rename_without_collisions(
    df: DataFrame, renames: dict[str, str], reserved_names: Iterable[str] = ()
) -> DataFrame:
    """Rename columns, falling back to a unique name on collision. Display headers are preserved."""
    if not renames:
        return df
    new_names = {}
    used_names = [*reserved_names, *df.columns]
    for old, new in renames.items():
        new_names[old] = make_unique_name(new, [*used_names, *new_names.values()])
    headers = get_column_headers(df).items()
    return df.select(
        *[
            alias_with_header(column(name), new_names.get(name, name), header)
            for name, header in headers
        ]
    )


def restore_headers(source_df: DataFrame, df: DataFrame) -> DataFrame:
    """Copy header metadata from ``source_df`` to ``df``, since aggregations and expressions drop it."""
    source_headers = {
        name: header
        for name, header in get_column_headers(source_df).items()
        if header != name and name in df.columns
    }
    if not source_headers:
        return df
    return df.select(
        *[
            alias_with_header(column(name), name, source_headers.get(name, current))
            for name, current in get_column_headers(df).items()
        ]
    )
