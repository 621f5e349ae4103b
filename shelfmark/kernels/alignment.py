"""Compute Levenshtein edit scripts, since Spark's ``levenshtein`` returns only the distance."""

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_DP_CELLS = 4_000_000
_EDIT_LIST_TYPE = pa.list_(
    pa.struct([("printed", pa.string()), ("typed", pa.string())])
)


def edit_scripts(printed: pa.Array, typed: pa.Array) -> pa.Array:
    """Apply :func:`edit_script` row by row to two non-null string columns."""
    return pa.array(
        list(map(edit_script, printed.to_pylist(), typed.to_pylist())), _EDIT_LIST_TYPE
    )


def edit_script(printed: str, typed: str) -> list[tuple[str, str]]:
    """Return a minimal list of (character, replacement) edits that transforms ``printed`` into ``typed``.

    An insertion has "" as its character, and a deletion has "" as its replacement.
    """
    prefix_len = len(os.path.commonprefix([printed, typed]))
    a, b = printed[prefix_len:], typed[prefix_len:]
    if len(a) > 1 and len(a) * len(b) > _MAX_DP_CELLS:
        # Hirschberg's algorithm keeps memory linear: split b where an optimal alignment crosses the midpoint of a.
        mid = len(a) // 2
        split = np.argmin(
            _compute_last_distance_row(a[:mid], b)
            + _compute_last_distance_row(a[mid:][::-1], b[::-1])[::-1]
        )
        return edit_script(a[:mid], b[:split]) + edit_script(a[mid:], b[split:])

    dp = list(_iter_distance_rows(a, b))
    edits, i, j = [], len(a), len(b)
    while dp[i][j]:
        if i and j and dp[i][j] == dp[i - 1][j - 1] + (a[i - 1] != b[j - 1]):
            old, new = a[i - 1], b[j - 1]
        elif i and dp[i][j] == dp[i - 1][j] + 1:
            old, new = a[i - 1], ""
        else:
            old, new = "", b[j - 1]
        i, j = i - len(old), j - len(new)
        if old != new:
            edits.append((old, new))
    return edits[::-1]


def _iter_distance_rows(a: str, b: str) -> Iterator[np.ndarray]:
    """Yield one DP row per prefix of ``a``, containing its edit distance to every prefix of ``b``."""
    code_points = np.fromiter(map(ord, b), np.int32, len(b))
    row = offsets = np.arange(len(b) + 1, dtype=np.int32)
    yield row
    for char in a:
        next_row = row + 1
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (code_points != ord(char)))
        row = np.minimum.accumulate(next_row - offsets) + offsets
        yield row


def _compute_last_distance_row(a: str, b: str) -> np.ndarray:
    return deque(_iter_distance_rows(a, b), maxlen=1)[0]
