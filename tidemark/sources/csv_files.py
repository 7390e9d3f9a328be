"""Reading CSV files with a header row.

Quoted fields may hold commas, and a doubled quote inside a quoted field
stands for one quote (the escape character is the quote itself, not a
backslash, so such fields never shift later columns). An empty field is NULL.
Passing a schema skips the type-inference pass over the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.values import decimal_number

# Text that stands for a missing number in uploaded files, compared case-insensitively.
NA_TOKENS = ("na", "n/a", "nan")


def _reader(spark: SparkSession):
    return spark.read.option("header", True).option("quote", '"').option("escape", '"')


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file as a DataFrame: typed by ``schema``, or by inference when none is given."""
    reader = _reader(spark)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_numeric(
    spark: SparkSession, path: str, cols: Sequence[str], na_tokens: Sequence[str] = NA_TOKENS
) -> DataFrame:
    """The named columns of a CSV file as doubles.

    Missing-value tokens (``NA``, ``N/A``, ``nan`` in any case by default) and
    text that is not a number become NULL, so the columns stay numeric.
    """
    raw = _reader(spark).csv(path)
    tokens = [t.lower() for t in na_tokens]

    def number(c: str):
        text = F.trim(F.col(c))
        return F.when(~F.lower(text).isin(*tokens), text.try_cast("double")).alias(c)

    return raw.select(*[number(c) for c in cols])


PASSENGER_TABLES = ("passengers", "passengers_test", "passenger_batches")
PASSENGER_FIELDS = {
    "passenger_id": "bigint", "survived": "int", "pclass": "int", "name": "string", "sex": "string", "age": "double",
    "sibsp": "int", "parch": "int", "ticket": "string", "fare": "double", "cabin": "string", "embarked": "string",
}


def read_passengers(spark: SparkSession, path: str, as_batches: bool = False) -> DataFrame:
    """Passenger CSV files with the columns and types of the passenger tables.

    Header names match whatever their case and underscores (``PassengerId`` is
    ``passenger_id``); columns the files lack are left out. Numbers that are
    missing-value tokens or not numbers become NULL. As batches, every file is
    one delivery, received when the file was last written.
    """
    raw = _reader(spark).csv(path)
    header = {c.lower().replace("_", ""): c for c in raw.columns}

    def typed(column: str, kind: str):
        text = F.col(f"`{header[column.replace('_', '')]}`")
        if kind == "string":
            return text.alias(column)
        number = F.when(F.lower(F.trim(text)) == "nan", F.lit(float("nan"))).otherwise(decimal_number(text))
        if kind == "double":
            return number.alias(column)
        whole = F.when(number == F.floor(number), number.try_cast(kind))
        return F.coalesce(text.try_cast(kind), whole).alias(column)

    fields = [typed(c, kind) for c, kind in PASSENGER_FIELDS.items() if c.replace("_", "") in header]
    if as_batches:
        delivery = [F.xxhash64("_metadata.file_path").alias("batch_id"), F.col("_metadata.file_modification_time").alias("received_at")]
        return raw.select(*delivery, *fields)
    return raw.select(*fields)
