"""Readers for external files that lack `row_no`, which is derived from file and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import project
from starloom.operators.numbering import add_sequential_id
from starloom.sources.csv_files import read_csv
from starloom.sources.feed import texts


def read_text_table(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files with a header and any line ending as string columns. For `multiline`, see `read_csv`."""
    return _add_row_numbers(
        read_csv(spark, path, texts(*columns), multiline, lineSep=None)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row, with its full text in `body`."""
    return _add_row_numbers(spark.read.text(path, wholetext=True)).withColumnRenamed(
        "value", "body"
    )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    # Each block is read by a single task, so IDs increase monotonically within it.
    sort_keys = {
        "file_path": "_metadata.file_path",
        "block_start": "_metadata.file_block_start",
        "place_in_block": "monotonically_increasing_id()",
    }
    return add_sequential_id(
        project(df, "*", **sort_keys), list(sort_keys), "row_no"
    ).drop(*sort_keys)
