"""Whole UTF-8 texts as NumPy byte arrays inside Spark tasks.

Operators that need per-byte work get each Arrow batch in blocks of a few
megabytes. A block always holds whole texts, so one very long text makes one
large block and no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21

# words are runs of ASCII digits, ASCII letters and anything outside ASCII
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x41:0x5B] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True

# lower-cases A-Z and leaves every other byte as it is
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text in them; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows that hold about ``size`` bytes of text each."""
    _, offsets = utf8(batch.column(text))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def map_text(
    docs: DataFrame, text: str, new: str, compute: Callable[[pa.Array], Sequence[pa.Array]], drop: Sequence[str] = ()
) -> DataFrame:
    """``docs`` with the columns of the DDL string ``new``, computed from the text column.

    ``compute`` gets a block of texts and returns one array per new column. An
    input column named like a new one is replaced; those in ``drop`` go.
    """
    added = StructType.fromDDL(new)
    gone = {name.lower() for name in (*added.names, *drop)}
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    inner = "text"
    while inner in names:
        inner += "_"
    source = docs.select(*[docs[n] for n in names], docs[text].alias(inner))

    def run(batches):
        for batch in batches:
            for block in blocks(batch, inner):
                columns = [block.column(n) for n in names] + list(compute(block.column(inner)))
                yield pa.RecordBatch.from_arrays(columns, names=names + added.names)

    return source.mapInArrow(run, StructType(kept + added.fields))


def word_spans(data: np.ndarray, offsets: np.ndarray, word: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never runs over the end of its text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), np.uint64(base))
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, the same wherever the word stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * _power("up", _MULTIPLIER, len(data)), out=sums[1:])
    inverse = _power("down", pow(_MULTIPLIER, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def columns_of_bytes(data: np.ndarray, offsets: np.ndarray, width: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of ``width`` bytes, turned so that row i holds byte i of every piece.

    Also returns the text each piece belongs to. Automata can then step through
    all pieces at once. The last piece of a text is filled up with ``pad``.
    """
    lengths = np.diff(offsets)
    pieces = -(-lengths // width)
    ends = np.cumsum(pieces)
    flat = np.full(int(pieces.sum()) * width, pad, np.uint8)
    shift = (ends - pieces) * width - offsets[:-1]
    flat[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    return np.ascontiguousarray(flat.reshape(-1, width).T), np.repeat(np.arange(len(lengths)), pieces)
