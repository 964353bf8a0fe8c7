"""Sum and rank what the neighbours of a user's items suggest, many users at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _keys(lists: pa.Array) -> np.ndarray:
    """The numbers of all lists, each with its list's place in the upper half."""
    return np.repeat(np.arange(len(lists)) << 32, pc.list_value_length(lists).to_numpy()) | lists.flatten().to_numpy()


def best_unseen(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``n`` items of highest total score that each user lacks (ties: lower number).

    A row has a user's own ``items``, and all suggestions: ``found``, with
    their ``scores`` in millionths.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, where = np.unique(_keys(batch["found"]), return_inverse=True)
            total = np.bincount(where, batch["scores"].flatten().to_numpy(), len(found))
            unseen = ~np.isin(found, _keys(batch["items"]))
            found, total = found[unseen], total[unseen]
            order = np.lexsort((-total, found >> 32))
            user = found[order] >> 32
            rank = np.arange(1, len(user) + 1) - np.searchsorted(user, user)
            order, user, rank = order[rank <= n], user[rank <= n], rank[rank <= n]
            yield pa.RecordBatch.from_pydict({
                "content_type": batch["content_type"].take(pa.array(user)), "user_id": batch["user_id"].take(pa.array(user)),
                "rank": pa.array(rank, pa.int32()), "number": pa.array(found[order] & 0xFFFFFFFF, pa.int32()), "score": total[order] / 1e6})

    return run
