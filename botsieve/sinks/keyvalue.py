"""Delivery of set members and blocklist entries to an external key-value store.

Requests go out from the workers, one client for each task, never through the
Spark driver.  The caller passes a factory that builds a client on the worker; a
client has ``add_member(set_name, member, ttl_seconds)``,
``set_if_absent(key, value, ttl_seconds)`` and ``close()``.

Each request sent becomes a row of a log table.  A task that fails is run again
and sends its requests again: the store must treat them as it treats any repeat,
and a key that is set already stays as it is.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from .batches import BatchTable

# The delivery code runs in Python workers; ship it with the task so
# the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADD_MEMBER, SET_IF_ABSENT = "SADD", "SET_NX"
REQUEST_SCHEMA = "command string, key string, value string, ttl_seconds int"


class RecordingClient:
    """Stands in for a store where none is reachable: the log of requests is then the only trace."""

    def add_member(self, set_name: str, member: str, ttl_seconds: int) -> None:
        pass

    def set_if_absent(self, key: str, value: str, ttl_seconds: int) -> None:
        pass

    def close(self) -> None:
        pass


def request_log(path: str) -> BatchTable:
    """The table of all requests sent: ``command``, ``key``, ``value``, ``ttl_seconds`` and ``batch_id``."""
    return BatchTable(path, REQUEST_SCHEMA)


def _send(factory: Callable, ttl_seconds: int) -> Callable[[Iterable], Iterator]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = factory()
        try:
            for batch in batches:
                commands = []
                for kind, name, value in zip(*(batch.column(c).to_pylist() for c in ("kind", "name", "value"))):
                    member = kind == "member"
                    (client.add_member if member else client.set_if_absent)(name, value, ttl_seconds)
                    commands.append(ADD_MEMBER if member else SET_IF_ABSENT)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(commands, pa.string()), batch.column("name"), batch.column("value"),
                     pa.array([ttl_seconds] * len(commands), pa.int32())], ["command", "key", "value", "ttl_seconds"])
        finally:
            client.close()
    return run


def deliver(commands: DataFrame, factory: Callable, ttl_seconds: int, log: BatchTable, batch_id: int = 0) -> None:
    """Send ``kind, name, value`` rows (``kind`` is ``member`` or ``entry``) to the store and log them."""
    log.write(commands.select("kind", "name", "value").mapInArrow(_send(factory, ttl_seconds), REQUEST_SCHEMA), batch_id)
