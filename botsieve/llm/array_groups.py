"""Numpy arrays that travel through a shuffle as bytes, one row for each group and task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def deal(to: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row for each group in ``to``, with that group's values of each array as bytes."""
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1)) if len(to) else np.zeros(1, np.int64)
    columns = [pa.array(to[order][cuts[:-1]].astype(np.int32))]
    for values in arrays.values():
        raw, width = values[order].tobytes(), values.itemsize
        columns.append(pa.array([raw[a * width : b * width] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["part", *arrays])


def collect(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All values of one array that reached this group."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
