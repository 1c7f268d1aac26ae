"""ferry: move, split and query file-based tables with Spark.

The package converts tables between CSV, Parquet, Avro, JSON and plain text,
turns delimited text deliveries (plain or gzipped) into named string columns,
quarantines lines that do not fit, and answers SQL over the results.  Every
operation builds a DataFrame plan; bulk data never leaves the executors.
"""

from ferry.plans.ingest import ingest_files_resumably, ingest_text_files
from ferry.plans.jobs import compact, convert, preview, read_back, sql_over_view
from ferry.plans.keyed import KeyedTable
from ferry.sinks.writers import write
from ferry.sources.formats import AVRO_FORMAT, Format, Source, Target
from ferry.sources.readers import load, read_table, read_text, read_text_lines

__all__ = [
    "AVRO_FORMAT",
    "Format",
    "KeyedTable",
    "Source",
    "Target",
    "compact",
    "convert",
    "ingest_files_resumably",
    "ingest_text_files",
    "load",
    "preview",
    "read_back",
    "read_table",
    "read_text",
    "read_text_lines",
    "sql_over_view",
    "write",
]
