"""CSV and JSON Lines datasets that read back exactly what was written.

Spark's CSV defaults lose data on a write-and-reload cycle: the writer trims
leading and trailing spaces, timestamps keep only milliseconds, an empty
string and a null are both read back as null, and values holding line breaks
split into several records.  The option sets below avoid all of that:

* the writer keeps surrounding spaces and quotes with doubled quotes;
* timestamps are written with all six fractional digits;
* a null is written as an empty unquoted field and an empty string as ``""``;
  on reading, only the unquoted empty field maps to null;
* the reader accepts records that span lines.

Readers take a declared schema.  Inference is available (``schema=None``) but
costs an extra pass over the files and may narrow or change types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# An unquoted empty field is handed to Spark as the null marker below, a quoted
# empty field as "", so the two stay apart.  The marker is a NUL character,
# which does not occur in text columns.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, mode: str = "errorifexists", rows_per_file: int = 0
) -> None:
    """Write ``df`` as a folder of CSV part files.

    ``mode`` is Spark's save mode: ``errorifexists`` (the default) refuses to
    touch an existing target, ``overwrite`` replaces it.  ``rows_per_file``
    bounds the files of tables with line breaks in their values, as one task
    must read such a file from start to end; 0 means no bound.
    """
    (
        df.write.mode(mode)
        .options(**CSV_WRITE_OPTIONS)
        .option("header", str(header).lower())
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    header: bool = True,
    infer: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or a folder of part files as one table.

    With ``header`` set, the first line of every part is skipped.  Columns
    are matched by position against ``schema``; without one they are inferred,
    or all text with ``infer=False``.  ``multi_line=False`` is for tables whose
    values hold no line breaks: Spark then splits large files over many tasks.
    """
    reader = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", str(multi_line).lower())
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON Lines; null fields are written, not omitted."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", _TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", _TIMESTAMP_NTZ_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
