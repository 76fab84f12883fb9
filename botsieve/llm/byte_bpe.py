"""Byte-level BPE: texts to token ids and back, by the ranks of a tiktoken file.

A text is split into pieces by the vocabulary's pattern.  Distinct pieces of
similar length form one padded matrix of token ids; in each round every row
merges its leftmost pair of least rank, and rows without a pair leave.  Pairs
are looked up in a hash table of arrays, so a round is a few array operations
for thousands of pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from . import text_arrays as ta
from .token_cache import TokenCache

#: How the vocabularies split text: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: UTF-8 bytes of white space outside ASCII.
_WIDE_SPACE = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

_NO_PAIR = np.int32(2**31 - 1)
_SLICE_BYTES = 1 << 20
_LONG = 64


def read_ranks(raw: bytes) -> list[bytes]:
    """Token bytes in order of rank, from the lines of a ``.tiktoken`` file."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, raw.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """Rank of the token that two tokens make, by open addressing in two arrays."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        pairs = [
            (rank[token[:cut]], rank[token[cut:]], i)
            for i, token in enumerate(tokens) for cut in range(1, len(token))
            if token[:cut] in rank and token[cut:] in rank
        ]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(np.ceil(np.log2(4 * len(pairs) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.made = np.full(1 << self.bits, _NO_PAIR, np.int32)
        keys, self.probes = left << 32 | right, 0
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.made[slot[put]] = keys[put], made[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, made, slot = keys[rest], made[rest], (slot[rest] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; a pair that makes no token, or has a padded side, gets the highest value."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) << 32 | right).ravel()
        found = np.full(keys.shape, _NO_PAIR, np.int32)
        open_, slot = np.flatnonzero(keys >= 0), self._slot(keys[keys >= 0])
        for _ in range(self.probes):
            held = self.keys[slot]
            hit = held == keys[open_]
            found[open_[hit]] = self.made[slot[hit]]
            more = ~hit & (held != -1)
            open_, slot = open_[more], (slot[more] + 1) & (len(self.keys) - 1)
            if not len(open_):
                break
        return found.reshape(left.shape)


def merge_rows(rows: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge each padded row to the end; the result is padded with -1."""
    done = np.full(rows.shape, -1, np.int32)
    which, rank = np.arange(len(rows)), table.ranks(rows[:, :-1], rows[:, 1:])
    while len(rows):
        at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
        least = rank[np.arange(len(rows)), at] if rank.shape[1] else np.full(len(rows), _NO_PAIR)
        busy = least != _NO_PAIR
        if not busy.all():
            done[which[~busy], : rows.shape[1]] = rows[~busy]
            rows, rank, which, at, least = rows[busy], rank[busy], which[busy], at[busy], least[busy]
            if not len(rows):
                break
        row = np.arange(len(rows))
        rows[row, at] = least
        # Close the gap that the right half of the pair leaves.
        take = np.arange(rows.shape[1] - 1)[None, :]
        take = take + (take > at[:, None])
        rows = np.take_along_axis(rows, take, axis=1)
        rank = np.take_along_axis(rank, np.minimum(take[:, :-1], rank.shape[1] - 1), axis=1)
        if rank.shape[1]:
            for near in (at - 1, at):
                ok = (near >= 0) & (near < rank.shape[1])
                rank[row[ok], near[ok]] = table.ranks(rows[row[ok], near[ok]], rows[row[ok], near[ok] + 1])
    return done


def merge_long(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge one long piece; equal pairs of least rank merge together where the order cannot matter."""
    rank = table.ranks(ids[:-1], ids[1:])
    while len(rank) and (least := rank.min()) != _NO_PAIR:
        at = np.flatnonzero(rank == least)
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        at = at[run % 2 == 0]  # of overlapping pairs, the left one first
        padded = np.concatenate([[-1], ids, [-1]])
        made = np.full(len(at), least, np.int32)
        beside = [table.ranks(padded[at], made), table.ranks(made, padded[at + 3]), table.ranks(made[:1], made[:1])]
        if min(x.min() for x in beside) < least:
            at = at[:1]
        ids = ids.copy()
        ids[at] = least
        ids = np.delete(ids, at + 1)
        rank = table.ranks(ids[:-1], ids[1:])
    return ids


class Decoder:
    """The bytes of each token of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and the bounds of each document's bytes."""
        length = self.token_length[ids]
        return ta.gather(self.token_bytes, self.token_start[ids], length), np.concatenate([[0], np.cumsum(length)])[bounds]


class ByteBpe:
    """Encoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.table = PairTable(tokens)
        single = {token: i for i, token in enumerate(tokens) if len(token) == 1}
        self.byte_ids = np.array([single[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(pattern)
        self.cache = TokenCache(self._encode_strings)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(p) for p in pieces], np.int64)
        start = np.cumsum(length) - length
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        groups, count, low = [], np.zeros(len(pieces), np.int64), 0
        for high in (4, 8, 12, 16, 24, 32, _LONG):
            group = np.flatnonzero((length > low) & (length <= high))
            low = high
            if len(group):
                at = np.arange(high)[None, :]
                inside = at < length[group][:, None]
                rows = np.where(inside, ids[np.minimum(start[group][:, None] + at, len(ids) - 1)], -1).astype(np.int32)
                merged = merge_rows(rows, self.table)
                count[group] = (merged >= 0).sum(axis=1)
                groups.append((group, merged[merged >= 0]))
        for i in np.flatnonzero(length > _LONG):
            merged = merge_long(ids[start[i] : start[i] + length[i]], self.table)
            count[i] = len(merged)
            groups.append((np.array([i]), merged))
        if not groups:
            return np.zeros(0, np.int32), count
        # Back from length order to the order of the pieces.
        order = np.concatenate([g for g, _ in groups])
        flat = np.concatenate([m for _, m in groups])
        begin = np.empty(len(pieces), np.int64)
        begin[order] = np.cumsum(count[order]) - count[order]
        return ta.gather(flat, begin, count), count

    def _encode_strings(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        number, places, parts = {}, [], np.zeros(len(strings), np.int64)
        for i, text in enumerate(strings):
            found = self.pattern.findall(text.decode("utf-8", "surrogateescape"))
            parts[i] = len(found)
            places.extend(number.setdefault(p, len(number)) for p in found)
        ids, count = self._encode_pieces([p.encode("utf-8", "surrogateescape") for p in number])
        places = np.array(places, np.int64)
        each = count[places]
        flat = ta.gather(ids, (np.cumsum(count) - count)[places], each)
        ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(parts)])]
        return flat, np.diff(ends)

    def _stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches that the pattern never crosses, in order: each word with the space before it, and the rest."""
        start, end, doc = ta.words(data, bounds)
        # The end of each document closes its last white space like an empty word.
        place = np.searchsorted(doc, np.arange(len(bounds) - 1), side="right")
        stop = bounds[1:]
        word = np.insert(np.ones(len(start), bool), place, False)
        start, end, doc = np.insert(start, place, stop), np.insert(end, place, stop), np.insert(doc, place, np.arange(len(stop)))
        before = np.concatenate([[0], end[:-1]])
        before = np.maximum(before, bounds[:-1][doc])
        gap = word & (start > before)
        last = np.where(gap, start - 1, start)
        spaced = gap & (data[np.minimum(last, len(data) - 1)] == 0x20)
        unit = np.where(spaced, last, start)
        starts = np.stack([before, last, unit], axis=1).ravel()
        ends = np.stack([last, unit, end], axis=1).ravel()
        full = ends > starts
        return starts[full], ends[full], np.repeat(doc, 3)[full]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents in a row, and the bounds of each document's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        start, end, doc = self._stretches(data, bounds)
        if _WIDE_SPACE.search(data):
            # Rare white space can join two stretches: such documents are split as a whole.
            whole = np.array([bool(_WIDE_SPACE.search(data[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
            keep = ~whole[doc]
            rows = np.flatnonzero(whole)
            start, end = np.concatenate([start[keep], bounds[rows]]), np.concatenate([end[keep], bounds[rows + 1]])
            order = np.argsort(start, kind="stable")
            start, end = start[order], end[order]
        ids, count = self.cache.ids_of(data, start, end)
        ends = np.concatenate([[0], np.cumsum(count)])
        return ids, ends[np.searchsorted(start, bounds, side="left")]


@lru_cache(maxsize=2)
def _encoder(raw: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(raw))


@lru_cache(maxsize=2)
def _decoder(raw: bytes) -> Decoder:
    return Decoder(read_ranks(raw))


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    bounds = bounds.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)]).cast(pa.binary())


def encode(documents: DataFrame, ranks: str, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every whole text.

    ``ranks`` is the path of a ``.tiktoken`` file, read here and sent to the
    workers (under two megabytes).  A null or empty text has no ids; repeated
    rows are encoded like any other.  ``with_decoded`` adds ``decoded``, read back
    from the ids in the same pass.
    """
    with open(ranks, "rb") as file:
        raw = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(raw)
        for batch in ta.slices(batches, "text", _SLICE_BYTES):
            ids, bounds = encoder.encode(*ta.flat_bytes(batch.column("text")))
            columns = {"doc_id": batch.column("doc_id"), "ids": _binary(ids.astype("<u4"), bounds)}
            if with_decoded:
                columns["decoded"] = _binary(*_decoder(raw).decode(ids, bounds))
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary" + ", decoded binary" * with_decoded)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for."""
    with open(ranks, "rb") as file:
        raw = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "ids", _SLICE_BYTES):
            data, bounds = ta.flat_bytes(batch.column("ids"))
            ids = data.view("<u4") if len(data) else np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(*_decoder(raw).decode(ids, bounds // 4))], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, fields + ", decoded binary")
