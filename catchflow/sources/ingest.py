"""Ingest rules shared by every source format.

Catch extracts come from a reader that trims fields, so every text value is
trimmed before the blank and ``NA`` checks.  Trade extracts are taken as they
are: only empty text and ``NA`` become null, and product codes keep or lack
their leading zeros exactly as given.  Numbers pass unchanged and no row is
dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from catchflow import schemas
from catchflow.functions.text import blank_to_null


def _normalize(df: DataFrame, schema: StructType, trim: bool) -> DataFrame:
    columns = []
    for field in schema.fields:
        column = F.col(field.name)
        number = not isinstance(field.dataType, StringType)
        if isinstance(df.schema[field.name].dataType, StringType) or not number:
            # Numbers read as text may be blank or NA too, which a cast would refuse.
            column = blank_to_null(column.cast("string"), trim=trim or number)
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def normalize_catch(df: DataFrame) -> DataFrame:
    """Catch rows under the ingest rules: trimmed text, blanks and NA as null."""
    return _normalize(df, schemas.CATCH, trim=True)


def normalize_trade(df: DataFrame) -> DataFrame:
    """Trade rows under the ingest rules: blanks and NA as null, nothing trimmed."""
    return _normalize(df, schemas.TRADE, trim=False)
