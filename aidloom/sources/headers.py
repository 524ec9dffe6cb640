"""Cell lookup by header name, for sources whose column order varies between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike


def header_positions(header: ColumnLike, column_headers: Mapping[str, str]) -> Column:
    """Return a struct with the first 1-based position of each header name in ``header``, or 0 if missing."""
    return F.struct(
        *(
            F.array_position(header, header_name).cast("int").alias(name)
            for name, header_name in column_headers.items()
        )
    )


def cell_at(cells: ColumnLike, position: Column) -> Column:
    """Return the cell at a position from ``header_positions``, or null if the header name or cell is missing."""
    return F.get(cells, position - 1)


def column_names(
    header: Sequence[str | None], reserved: Sequence[str] = ()
) -> list[str]:
    """Build unique column names from a header, renaming blank, duplicate and reserved names (case-insensitive)."""
    names = []
    used_names = {name.lower() for name in reserved}
    for position, header_name in enumerate(header, 1):
        name = header_name or f"column_{position}"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names
