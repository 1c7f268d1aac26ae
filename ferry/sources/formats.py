"""Format tags and the source/target descriptions that jobs are built from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import StructType

# Avro ships inside Spark's SQL jar, but only its class name resolves; the short
# name "avro" is not registered.  Keep the name in one place.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class Format(str, Enum):
    """File formats a table can be read from or written to."""

    CSV = "csv"  # positional columns _c0.._cN; on write, no header line
    CSV_HEADER = "csv_header"  # first line of each file names the columns
    PARQUET = "parquet"
    AVRO = "avro"
    JSON = "json"  # one object per line
    TEXT = "text"  # one row per line, single column ``value``

    @classmethod
    def of(cls, value: "Format | str") -> "Format":
        if isinstance(value, Format):
            return value
        key = str(value).strip().lower().replace("-", "_")
        aliases = {"csvheader": "csv_header", "txt": "text", "jsonl": "json"}
        key = aliases.get(key, key)
        try:
            return cls(key)
        except ValueError:
            raise ValueError(f"unknown format {value!r}; expected one of {[f.value for f in cls]}") from None


@dataclass(frozen=True)
class Source:
    """A table to read: a path (file, folder or glob), its format and reader options."""

    path: str
    format: Format | str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None


@dataclass(frozen=True)
class Target:
    """A folder to write: format, writer options, save mode and partition columns.

    ``mode`` defaults to ``errorifexists``: an existing target fails the write
    and stays untouched.  ``overwrite`` replaces it, but never when the target
    holds a file the written table reads from.
    """

    path: str
    format: Format | str
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "errorifexists"
    partition_by: tuple[str, ...] = ()
