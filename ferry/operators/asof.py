"""Which state of a key was current at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def states_at(asked: DataFrame, states: DataFrame, key: Sequence[str], at: str, since: str) -> DataFrame:
    """The distinct (``key``, ``at``) of ``asked``, each with ``state``: the last of the key's ``states`` that began by then.

    ``states`` holds one row per key and time ``since`` from which it held; ``state`` is a struct of
    all its columns but the key, null where none had begun. Questions are made distinct first, so a
    key asked about very often costs one row per distinct time. Rows with a null key
    or time are left out; join the answers to the rows that ask with a left join.
    """
    known = [F.col(c).isNotNull() for c in (*key, at)]
    questions = asked.select(*key, at).distinct()
    for condition in known:
        questions = questions.where(condition)
    state = F.struct(*(c for c in states.columns if c not in key))
    begun = states.select(*key, F.col(since).alias("_at"), state.alias("state"), F.lit(False).alias("_asked"))
    missing = F.lit(None).cast(begun.schema["state"].dataType)
    events = begun.union(questions.select(*key, F.col(at).alias("_at"), missing, F.lit(True)))
    # Rows of the same time see each other, so a state counts from the moment it begins.
    until_then = Window.partitionBy(*key).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.select(*key, F.col("_at").alias(at), F.last("state", ignorenulls=True).over(until_then).alias("state"), "_asked")
    return found.where("_asked").drop("_asked")
