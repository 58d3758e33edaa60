"""Headed CSV import and export that keep awkward text intact.

Text may hold commas, double quotes, line feeds, carriage returns, tabs and
outer spaces.  Values are written quoted with doubled quotes and read back
with multi-line parsing; outer white space is never trimmed.  The only value
that does not survive is the empty string, which reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.sources.storage import new_run_dir, publish

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Else the reader guesses it from the first line end, which may stand in a text.
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files into the folder ``path``.

    Each task writes its own part file, with a header line of its own if
    ``header``; readers use the header of every part.
    """
    options = dict(CSV_OPTIONS, header=str(header).lower(), quoteAll="true")
    df.write.mode(mode).options(**options).csv(path)


def publish_csv(df: DataFrame, place: str) -> None:
    """Make ``df`` the headed CSV at ``place``, instead of what was published there before."""
    finished = new_run_dir(df.sparkSession, "unpublished")
    write_csv(df, finished)
    publish(df.sparkSession, finished, place)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 CSV).

    With a schema the columns are typed as declared (and, for headerless
    files, named by it); without one, types are inferred by an extra pass
    over the data.
    """
    options = dict(CSV_OPTIONS, header="true" if header else "false")
    reader = spark.read.options(multiLine="true", **options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false" if header else "true")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
