"""Keep an intermediate table on shared storage, so that a lost executor costs no more than its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.session import new_work_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to a work folder and read back.

    Unlike a checkpoint, which computes its last stage twice, this runs each task once,
    and Spark then knows the table's size when it plans a join.
    """
    folder = new_work_dir(df.sparkSession, "saved")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
