"""Lossless CSV exports for tools that cannot read Parquet."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourgrid.storage.files import Location

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ISO_8601 = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_PART_FILE_PATTERN = re.compile(r"export-\d{5,}\.csv")


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to numbered part files (``export-00000.csv``, ...) in ``folder``, replacing any previous export.

    Every file has a header. Timestamps are ISO 8601 UTC, nulls are empty fields and empty strings are ``""``.

    The caller owns the folder, so it is never cleared. Once all new files are staged, each overwrites the existing
    file with the same name. Stale part files are truncated to the header, and unrelated files are left untouched.
    """
    target = Location(df.sparkSession, folder)
    staging_folder = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        df.write.options(**_CSV_OPTIONS, timestampFormat=_ISO_8601).csv(staging_folder)
        staged_files = [
            name
            for name in Location(df.sparkSession, staging_folder).names()
            if name.endswith(".csv")
        ]
        part_files = {
            f"export-{index:05d}.csv": name for index, name in enumerate(staged_files)
        }
        for name in (
            set(filter(_PART_FILE_PATTERN.fullmatch, target.names()))
            - part_files.keys()
        ):
            Location(df.sparkSession, f"{staging_folder}/{name}").create(
                _encode_header(df.columns)
            )
            part_files[name] = name
        for name, source in part_files.items():
            Location(df.sparkSession, f"{staging_folder}/{source}").move_onto(
                f"{folder}/{name}"
            )
    finally:
        Location(df.sparkSession, staging_folder).remove()


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV export. If no value contains a newline, pass ``line_breaks=False`` to make large files splittable."""
    # Spark also reads quoted empty strings as null unless nullValue is overridden, so use a sentinel no field contains.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, pathGlobFilter="export-*.csv"
    )
    return reader.csv(
        folder, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False
    )


def _encode_header(columns: list[str]) -> bytes:
    return (
        ",".join('"' + name.replace('"', '""') + '"' for name in columns).encode()
        + b"\n"
    )
