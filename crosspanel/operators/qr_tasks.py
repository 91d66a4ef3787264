"""Task-side QR reduction, shipped to the Python workers by value.

The functions here run inside ``mapInPandas`` and ``applyInPandas`` tasks and
use only NumPy and pandas, so the module is pickled by value: executors need
no installed copy of this library.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

R_COLUMNS = ["grp", "part", "row", "r"]


def reduce_stack(stack: np.ndarray) -> np.ndarray:
    """R factor of a stack of rows (rows kept as they are while there are fewer than columns)."""
    if stack.shape[0] > stack.shape[1]:
        return np.linalg.qr(stack, mode="r")
    return stack


def partition_factors(width: int):
    """A ``mapInPandas`` function: the R factor of each group's rows in one task."""

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.asarray(pdf["x"].tolist(), dtype=float).reshape(len(pdf), width)
            grp = pdf["grp"].to_numpy()
            for g in np.unique(grp):
                block = mat[grp == g]
                prev = acc.get(int(g))
                acc[int(g)] = reduce_stack(block if prev is None else np.vstack([prev, block]))
        rows = [(g, part, i, list(map(float, r))) for g, m in acc.items() for i, r in enumerate(m)]
        yield pd.DataFrame(rows, columns=R_COLUMNS)

    return run


def merge_factors(pdf):
    """An ``applyInPandas`` function: one R factor of the stacked factors of a group."""
    import pandas as pd

    r = reduce_stack(np.asarray(pdf["r"].tolist(), dtype=float))
    g, part = int(pdf["grp"].iloc[0]), int(pdf["part"].iloc[0])
    return pd.DataFrame([(g, part, i, list(map(float, x))) for i, x in enumerate(r)], columns=R_COLUMNS)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
