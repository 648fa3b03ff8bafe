"""Tables whose other columns may have any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def apart(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all but the ``used`` columns renamed, and a function that gives a result their names back.

    No column that an operator adds on the way can clash with them.  If the result
    has a column of its own by such a name, that one stays, as with ``withColumn``.
    """
    prefix = "_other"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = f"_{prefix}"
    hidden = {c: f"{prefix}_{k}" for k, c in enumerate(docs.columns) if c not in used}

    def restored(result: DataFrame) -> DataFrame:
        own = {c.lower() for c in result.columns}
        return result.drop(*(new for old, new in hidden.items() if old.lower() in own)).withColumnsRenamed({new: old for old, new in hidden.items() if old.lower() not in own})

    return docs.withColumnsRenamed(hidden), restored
