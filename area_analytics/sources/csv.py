"""Quote-aware CSV reading, for folders written by the sinks and for parsing raw lines.

Schemas are always declared; nothing is inferred, so a scan never needs an extra pass
over the data and types never drift between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from area_analytics.functions.columns import as_column

# RFC 4180 quoting: fields are wrapped in double quotes and a quote inside is doubled.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = False,
    trim: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a declared schema; unquoted empty fields are null."""
    reader = spark.read.schema(schema).options(**CSV_QUOTING).option("header", header)
    if trim:
        reader = reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    return reader.option("mode", "PERMISSIVE").csv(path)


def parse_csv_fields(value, n_fields: int, prefix: str = "f") -> Column:
    """Parse one CSV line into a struct of ``n_fields`` text fields plus ``_malformed``.

    Quoted fields lose their quotes and a doubled quote becomes one quote. ``_malformed``
    holds the line when it does not have exactly ``n_fields`` fields, else null.
    """
    fields = ", ".join(f"{prefix}{i} string" for i in range(n_fields))
    options = {
        **CSV_QUOTING,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_malformed",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1",
    }
    return F.from_csv(as_column(value), f"{fields}, _malformed string", options)
