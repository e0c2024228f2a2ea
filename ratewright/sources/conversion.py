"""Converting a source system's own column types to those of the landed tables, without loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.expressions import literal
from ratewright.sources.schemas import Schema, SchemaError, validate_schema

# Types that hold their values exactly, so that converting back proves that nothing was lost. Floats do not.
TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint", "decimal"},
    {"date", "timestamp_ntz", "timestamp"},
)

LOSSY_CAST_PATTERN = re.compile(r"\w+: \w+ has a value that \S+ cannot hold")


def conform_to_schema(name: str, rows: DataFrame, schema: Schema) -> DataFrame:
    """The rows with lower-case column names and the schema's types.

    A column that is missing, or of a type from another family, raises `SchemaError` at once. A value
    that converting would change fails the job that reads it, so the source is read only once.
    """
    rows = rows.toDF(*(column.lower() for column in rows.columns))
    converted = {}
    for column, found in rows.dtypes:
        wanted = schema.get(column, found)
        kinds = {data_type.partition("(")[0] for data_type in (found, wanted)}
        if found != wanted and any(kinds <= family for family in TYPE_FAMILIES):
            value = f"try_cast({column} AS {wanted})"
            complaint = literal(
                f"{name}: {column} has a value that {wanted} cannot hold"
            )
            is_lossless = f"try_cast({value} AS {found}) <=> {column}"
            converted[column] = F.expr(
                f"if({is_lossless}, {value}, raise_error({complaint}))"
            )
    rows = rows.withColumns(converted)
    validate_schema(name, rows, schema)
    return rows


@contextmanager
def refusing_lossy_values() -> Iterator[None]:
    """Turn the failure of a job on a value that `conform` could not convert into a `SchemaError`."""
    try:
        yield
    except Exception as error:
        if complaint := LOSSY_CAST_PATTERN.search(str(error)):
            raise SchemaError(complaint[0]) from error
        raise
