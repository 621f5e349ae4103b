"""SQL helpers for expanding one row into multiple rows."""

from collections.abc import Iterable, Sequence


def stacked(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a SQL ``stack`` expression that emits ``rows`` for every input row.

    Each item in ``rows`` holds one SQL expression for each of ``columns``.
    """
    values = [", ".join(row) for row in rows]
    return f"stack({len(values)}, {', '.join(values)}) AS ({', '.join(columns)})"
