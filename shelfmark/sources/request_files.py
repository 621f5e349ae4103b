"""Reader for request files: UTF-8 CSV with the author in the first column and the title in the second."""

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfmark.functions.text import has_text
from shelfmark.sources.filesystem import repartition_small_input

_FIELD_AND_COMMA = r'^(?:(?:"[^"]*")+|[^",][^,]*)?,'


def read_request_files(
    spark: SparkSession,
    path: str,
    header: bool = True,
    columns: Sequence[str] = ("author", "title"),
) -> DataFrame:
    """Read a request file, or a folder of them, with every column as a string.

    Fields map to columns by position. Quotes in a quoted field are escaped by doubling, and records never span lines.

    Args:
        header: Whether each file starts with a header. If so, column names come from the first file.
        columns: The column names to use if there is no header. Extra fields are dropped.

    Raises:
        ValueError: If a header is missing, or any file's header has fewer than two columns.
    """
    column_names = _deduplicate_column_names(
        _read_header(spark, path) if header else list(columns)
    )
    df = spark.read.schema(
        ", ".join(f"field_{i} string" for i in range(len(column_names)))
    ).csv(
        path,
        header=header,
        encoding="UTF-8",
        quote='"',
        escape='"',
        recursiveFileLookup=True,
    )
    return repartition_small_input(df).toDF(*column_names)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    lines = spark.read.text(path, recursiveFileLookup=True).where(
        "_metadata.file_block_start = 0"
    )
    header = (
        lines.where(has_text("value"))
        .selectExpr(
            "_metadata.file_path AS file",
            "value",
            "monotonically_increasing_id() AS place",
        )
        .groupBy("file")
        .agg(expr("min_by(value, place) AS line"))
        .withColumn("is_usable", col("line").rlike(_FIELD_AND_COMMA))
        .orderBy("is_usable", "file")
        .first()
    )
    if header is None:
        raise ValueError(f"{path} holds no request file with a header")
    if not header.is_usable:
        raise ValueError(
            f"the header of {header.file} needs an author and a title column: {header.line!r}"
        )
    return next(csv.reader([header.line]))


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append the column index to empty and duplicate names, as Spark's CSV reader does."""
    counts = Counter(name.lower() for name in names)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]
