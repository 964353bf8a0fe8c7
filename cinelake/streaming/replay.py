"""Run a stream job over a stored table, as if its rows were just arriving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.session import run_folder
from cinelake.streaming.activity import parquet_stream


def replay(table: DataFrame, order: str, start: Callable[[DataFrame], StreamingQuery], parts: int = 3) -> None:
    """Deliver ``table`` to the job that ``start`` begins, in ascending ``order`` (a number), and wait for its end.

    The rows arrive in ``parts`` about equal parts. After each the job stops,
    and it resumes from its checkpoint when the next part has arrived, so a
    replay also exercises the recovery that a live job depends on.
    """
    source = run_folder(table.sparkSession, "replay")
    cuts = sorted(set(table.approxQuantile(order, [n / parts for n in range(1, parts)], 0.05)))
    at = F.array_size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(order))) if cuts else F.lit(0)
    for part in range(len(cuts) + 1):
        table.filter(at == part).write.mode("append").parquet(source)
        start(parquet_stream(table.sparkSession, source)).awaitTermination()
