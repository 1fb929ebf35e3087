"""Spreadsheet-compatible CSV exports that round-trip losslessly."""

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storekpi.sources.folders import replacing

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "". Leading and
# trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_export(df: DataFrame, folder: str, replace: bool = False) -> DataFrame:
    """Write `df` as CSV and read it back. Overwrite an existing export only if `replace` is set.

    Sort order is preserved: a large export is split into part files ordered by file name, each
    with a header.
    """
    with (
        replacing(df.sparkSession, folder) if replace else nullcontext(folder)
    ) as target:
        df.write.csv(target, **_CSV_OPTIONS)
    return read_csv_export(df.sparkSession, folder, df.schema)


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on a header mismatch or malformed row."""
    # Spark also reads "" as null unless `nullValue` is a sentinel that never occurs in the data.
    null_marker = uuid.uuid4().hex
    return spark.read.csv(
        folder,
        schema,
        multiLine=True,
        nullValue=null_marker,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
