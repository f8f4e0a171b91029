"""CSV reader and writer with lossless round trips.

Files are UTF-8 with a header, ISO dates and embedded quotes escaped by doubling. Null is an empty field and
an empty string is `""`. Arrays are serialized as JSON.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_array_fields(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one file per partition into a new folder."""
    df.withColumns(
        {name: to_json(name) for name in _get_array_fields(df.schema)}
    ).write.csv(folder, **CSV_OPTIONS)


def read_csv(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_csv`. Malformed records fail the job instead of being parsed as nulls."""
    array_fields = _get_array_fields(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in array_fields else f.dataType)
            for f in schema
        ]
    )
    # By default, `""` is also read as null. With a `nullValue` that matches no data, only unquoted empty fields are.
    df = spark.read.csv(
        list(folders),
        csv_schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    return df.withColumns(
        {name: from_json(name, data_type) for name, data_type in array_fields.items()}
    )
