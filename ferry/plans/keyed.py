"""A keyed table kept as immutable base versions plus small change batches.

Layout under the table's root:

* ``v=<n>``: a complete table (one row per key) covering every change batch
  numbered below ``n``;
* ``changes/batch=<b>``: the rows of one delivery or streaming micro-batch,
  already reduced to one row per key.

Every folder counts only once Spark's commit protocol has marked it
committed (``_SUCCESS``).  The table is the newest base merged with the
committed change batches at or after its number, the row greatest in
``order`` winning per key.  Writing a change batch costs only its own rows, and
leaves the base's files as they are.  ``compact`` folds the changes into a new
base, which pays once they make up a fair share of it (``changed_share``).  Each write replaces its own
numbered folder, so re-applying a delivery or replaying a micro-batch after a
stop is harmless, and a half-written folder is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ferry.operators.latest import keep_latest
from ferry.session import list_subdirs, path_exists, stored_bytes
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Target


class KeyedTable:
    """A Parquet table with one row per ``key``, the row greatest in ``order`` winning."""

    def __init__(self, root: str, key: Sequence[str], order: Sequence[str]):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    def _numbers(self, spark: SparkSession, folder: str, prefix: str) -> list[int]:
        """Numbers of the folders with this prefix, committed or not, from one listing."""
        found = (name[len(prefix) :] for name in list_subdirs(spark, folder) if name.startswith(prefix))
        return sorted(int(number) for number in found if number.isdigit())

    def latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        """The newest committed base version (below ``below`` when given), or None."""
        for version in reversed(self._numbers(spark, self.root, "v=")):
            if (below is None or version < below) and path_exists(spark, f"{self.root}/v={version}/_SUCCESS"):
                return version
        return None

    def change_batches(self, spark: SparkSession, start: int = 0) -> list[int]:
        """Numbers of the committed change batches from ``start`` on."""
        folder = f"{self.root}/changes"
        batches = [b for b in self._numbers(spark, folder, "batch=") if b >= start]
        return [b for b in batches if path_exists(spark, f"{folder}/batch={b}/_SUCCESS")]

    def is_empty(self, spark: SparkSession) -> bool:
        """True when no base version and no change batch has been committed."""
        return self.latest_version(spark) is None and not self.change_batches(spark)

    def _state(self, spark: SparkSession, below: int | None) -> DataFrame | None:
        base = self.latest_version(spark, below)
        start = base or 0
        batches = [b for b in self.change_batches(spark, start) if below is None or b < below]
        parts = [f"{self.root}/v={base}"] if base is not None else []
        parts += [f"{self.root}/changes/batch={b}" for b in batches]
        if not parts:
            return None
        rows = spark.read.parquet(*parts)
        return rows if not batches else keep_latest(rows, self.key, self.order)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        """The table (everything numbered below ``below`` when given), or None while it is empty."""
        return self._state(spark, below)

    def merge(self, spark: SparkSession, incoming: DataFrame, version: int) -> DataFrame:
        """Write base version ``version``: everything numbered below it merged with ``incoming``."""
        current = self._state(spark, version)
        rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
        path = f"{self.root}/v={version}"
        write(keep_latest(rows, self.key, self.order), Target(path, Format.PARQUET, mode="overwrite"))
        return spark.read.parquet(path)

    def append(self, spark: SparkSession, incoming: DataFrame, batch: int) -> None:
        """Write change batch ``batch`` (its rows reduced to one per key); costs only those rows."""
        path = f"{self.root}/changes/batch={batch}"
        write(keep_latest(incoming, self.key, self.order), Target(path, Format.PARQUET, mode="overwrite"))

    def compact(self, spark: SparkSession, version: int) -> None:
        """Fold everything numbered below ``version`` into base version ``version``."""
        current = self._state(spark, version)
        if current is not None:
            write(current, Target(f"{self.root}/v={version}", Format.PARQUET, mode="overwrite"))

    def changed_share(self, spark: SparkSession) -> float:
        """Bytes of the change batches since the newest base, as a share of that base; infinite without a base."""
        base = self.latest_version(spark)
        changes = sum(stored_bytes(spark, f"{self.root}/changes/batch={b}") for b in self.change_batches(spark, base or 0))
        if base is None:
            return float("inf") if changes else 0.0
        return changes / max(1, stored_bytes(spark, f"{self.root}/v={base}"))
