"""Helpers for raw text files archived as a table of ``line_id``, ``file_name`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfmark.functions.text import has_text
from shelfmark.plans.checkpoints import stage
from shelfmark.plans.joins import skew_join

LINES_PER_CHUNK = 250_000
_FILE_DIGEST = "sha2(file_name, 256)"


def data_lines(archive: DataFrame) -> DataFrame:
    """Drop blank lines and headers. A file's header is its first non-blank line."""
    lines = skew_join(
        archive.where(has_text("raw_line")),
        _file_stats(archive),
        "file_name",
        stored=True,
    )
    return lines.where("line_id > header_id").selectExpr(*archive.columns)


def restore_files(
    archive: DataFrame,
    folder: str,
    include_headers: bool = True,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write the lines as text files under the new ``folder``, with one subfolder per archived file.

    A large file is split into chunks that each start with its header, so that it is not written by
    a single task. Subfolders are named by a digest of the file name, which is safe for any length
    and characters. If ``include_headers`` is False, header lines are omitted.
    """
    n_chunks_sql = f"ceil(n_lines / {lines_per_piece})"
    line_chunk_sql = f"array(pmod(xxhash64(line_id), {n_chunks_sql}))"
    header_chunks_sql = (
        f"sequence(0, {n_chunks_sql} - 1)" if include_headers else "array()"
    )
    (
        skew_join(archive, _file_stats(archive), "file_name", stored=True)
        .selectExpr(
            f"'x' || {_FILE_DIGEST} AS file",
            f"explode(if(line_id = header_id, {header_chunks_sql}, {line_chunk_sql})) AS piece",
            "line_id",
            "raw_line",
        )
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "line_id")
        .drop("line_id")
        .write.partitionBy("file", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def restored_file_digest() -> Column:
    """Extract the digest of the original file name from the path of a restored file."""
    return expr("regexp_extract(_metadata.file_path, '/file=x([0-9a-f]*)/piece=', 1)")


def with_archived_names(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Replace each :func:`restored_file_digest` in ``file_name`` with the original name. ``df`` may be a stream."""
    file_names = stage(
        archive.select("file_name")
        .distinct()
        .selectExpr(f"{_FILE_DIGEST} AS digest", "file_name")
    )
    lookup = (
        broadcast(file_names.frame) if file_names.fits_broadcast else file_names.frame
    )
    return (
        df.withColumnRenamed("file_name", "digest")
        .join(lookup, "digest")
        .select(df.columns)
    )


def _file_stats(archive: DataFrame) -> DataFrame:
    return (
        archive.where(has_text("raw_line"))
        .groupBy("file_name")
        .agg(expr("min(line_id) AS header_id"), expr("count(*) AS n_lines"))
    )
