"""Read a folder whose files were written under different versions of a schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.formats import AVRO_FORMAT, Format, Source
from ferry.sources.readers import load, stored_path

#: Whole-number types from narrow to wide, with the digits that each needs.
_WHOLE = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds every value of both; an error if there is none."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if a in _WHOLE and b in _WHOLE:
        return max(a, b, key=_WHOLE.__getitem__)
    for one, other in ((a, b), (b, a)):
        if isinstance(one, T.DoubleType) and (isinstance(other, T.FloatType) or _WHOLE.get(other, 99) <= 10):
            return one
        if isinstance(one, T.FloatType) and _WHOLE.get(other, 99) <= 10:
            return one if _WHOLE[other] <= 5 else T.DoubleType()
        if isinstance(one, T.DecimalType) and (other in _WHOLE or isinstance(other, T.DecimalType)):
            digits, scale = (_WHOLE[other], 0) if other in _WHOLE else (other.precision, other.scale)
            widest = max(one.scale, scale)
            needed = max(one.precision - one.scale, digits - scale) + widest
            if needed <= 38:
                return T.DecimalType(needed, widest)
    raise ValueError(f"no type holds all values of {a.simpleString()} and {b.simpleString()}")


def load_evolved(spark: SparkSession, path: str, fmt: Format = Format.AVRO) -> DataFrame:
    """All rows of the Avro or Parquet files under ``path``, with every column that any file has.

    Columns are matched by name. Each has the narrowest type that holds the values of all files, and is null
    where a row's file lacks it. Only the files' headers are read to compare schemas; files with
    equal ones are then read together.
    """
    files = [stored_path(f) for f in load(spark, Source(path, fmt)).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda file: load(spark, Source(file, fmt)).schema, files))
    alike: dict[str, list[str]] = {}
    types: dict[str, T.DataType] = {}
    for file, schema in zip(files, schemas):
        alike.setdefault(schema.json(), []).append(file)
        for field in schema:
            try:
                types[field.name] = common_type(types.get(field.name, field.dataType), field.dataType)
            except ValueError as error:
                raise ValueError(f"column {field.name}: {error}") from None
    parts = []
    for group in alike.values():
        rows = spark.read.format(AVRO_FORMAT if fmt is Format.AVRO else fmt.value).load(group)
        parts.append(rows.select(*((F.col(f"`{c}`") if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items())))
    return reduce(DataFrame.union, parts) if parts else load(spark, Source(path, fmt))
