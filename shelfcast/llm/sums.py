"""Adding up arrays over a whole table, with NumPy inside the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

AT_ONCE = 256  # partial sums that the driver or one task adds up


def partial_sums(of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    return run


def array_sum(df: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: type = np.float64) -> np.ndarray:
    """The sum over all Arrow batches of ``df`` of an array of ``size`` numbers; zeros for an empty table.

    Each task sends one array. Where there are many tasks, their arrays are
    added up on the cluster first, so the driver receives a bounded number.
    """
    parts = df.mapInArrow(partial_sums(of), "part binary")
    tasks = df.rdd.getNumPartitions()
    while tasks > AT_ONCE:
        tasks = -(-tasks // AT_ONCE)
        again = partial_sums(lambda b: np.sum([np.frombuffer(p.as_py(), dtype=kind) for p in b.column(0)], axis=0))
        parts = parts.repartition(tasks).mapInArrow(again, "part binary")
    return np.sum([np.zeros(size, dtype=kind), *[np.frombuffer(r.part, dtype=kind) for r in parts.collect()]], axis=0)
