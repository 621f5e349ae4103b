"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame


def row_multiset(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} of {expected.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value
