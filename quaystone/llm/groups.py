"""Groups of rows from a partition that Spark has sorted, for work on many small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal integer ``keys``; a run may span batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(1 + np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0))).tolist(), batch.num_rows]
        if waiting and tuple(values[:, 0]) != last:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, stop in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
        last = tuple(values[:, -1])
    if waiting:
        yield pa.Table.from_batches(waiting)


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Runs ``work`` on the rows of each group; a group has to fit into one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            out = work(group)
            if out is not None and out.num_rows:
                yield out

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
