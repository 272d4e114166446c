"""Names for helper columns that a caller's table does not use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many leading underscores as it takes to differ from all columns of ``df``."""
    used = {c.lower() for c in df.columns}
    longest = max((len(c) for c in used), default=0)
    return [next(n for k in range(1, longest + 2) if (n := "_" * k + name) not in used) for name in names]
