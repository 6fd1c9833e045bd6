"""Read and write CSV deliveries: UTF-8, a header row in every file, and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

UNREADABLE_RECORD = "unreadable_record"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_delivery(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a DataFrame as CSV files.

    Fields may contain line breaks, so the files are not splittable. `rows_per_file` keeps each one
    small enough for a single task.
    """
    df.write.options(
        **_DIALECT, lineSep="\n", quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_delivery(
    spark: SparkSession, path: str, schema: StructType | str, crlf: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header does not match it.

    CSV cannot distinguish null strings from '', so both load as ''. Corrupt records are kept, with
    their raw text in the extra column `unreadable_record`. Set `crlf` for Windows line endings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(
        StructType([*schema, StructField(UNREADABLE_RECORD, StringType())])
    )
    df = reader.options(
        **_DIALECT,
        lineSep="\r\n" if crlf else "\n",
        multiLine=True,
        # The default is the NUL character, which the parser would then strip from fields with quotes.
        charToEscapeQuoteEscaping='"',
        enforceSchema=False,
        columnNameOfCorruptRecord=UNREADABLE_RECORD,
    ).csv(path)
    return df.fillna("", schema.names)
