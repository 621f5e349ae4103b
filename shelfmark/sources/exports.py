"""Writers for user-facing output files. Existing output is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.checkpoints import checkpoint

REPORT_FOLDER = "matches"
_REPORT_FORMAT = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}


def write_report(
    report: DataFrame, output_dir: str, single_file: bool = True
) -> DataFrame:
    """Write a report as TSV with a header under ``<output_dir>/matches``.

    Values are trimmed. Null is written as an empty field and the empty string as two double quotes.

    Args:
        single_file: Whether to coalesce to one file. The report is still computed in parallel, but
            one task writes it. Pass False for very large reports, to get several files with a header each.

    Returns:
        The untrimmed report, checkpointed so that reusing it does not recompute the lookup.
    """
    checkpointed_df = checkpoint(report)
    writer = (
        checkpointed_df.coalesce(1) if single_file else checkpointed_df
    ).write.option("maxRecordsPerFile", 0)
    writer.options(**_REPORT_FORMAT).csv(f"{output_dir}/{REPORT_FOLDER}")
    return checkpointed_df


def read_report(
    spark: SparkSession, output_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read a report written by :func:`write_report`. Empty values become null."""
    reader = spark.read.schema(
        ", ".join(f"field_{i} string" for i in range(len(columns)))
    )
    return (
        reader.options(**_REPORT_FORMAT, multiLine=True)
        .csv(f"{output_dir}/{REPORT_FOLDER}")
        .toDF(*columns)
    )


def write_headerless_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files without headers, so they can be concatenated. Values are not trimmed."""
    df.write.csv(
        output_dir,
        header=False,
        encoding="UTF-8",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_workset(workset: DataFrame, output_dir: str) -> None:
    """Write the volume IDs, one per line, to ``<output_dir>/open`` and ``<output_dir>/restricted``."""
    workset.where("is_open").select("volume_id").write.text(f"{output_dir}/open")
    workset.where("NOT is_open").select("volume_id").write.text(
        f"{output_dir}/restricted"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
