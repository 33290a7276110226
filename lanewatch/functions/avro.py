"""Vectorized decoding of flat Avro binary records, one Arrow batch and one field at a time.

Spark's `from_avro` requires an optional package, and it accepts invalid UTF-8 and out-of-range timestamps.
Here each step decodes one field of every record in the batch with NumPy, avoiding per-row Python overhead.
"""

import sys
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Serialize this module with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The first millisecond of year 1 and the last of year 9999.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999
_MAX_VARINT_BYTES = 10

# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*\z"
)


class _BatchDecoder:
    """Tracks a read offset for each record in a batch. `ok` is set to false for records that fail to decode.

    Each public method decodes the next field of every record.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        # Pad the buffer so that a read past the last record stays in bounds and can be rejected afterwards.
        self._bytes = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(_MAX_VARINT_BYTES, np.uint8)]
        )
        self._at, self._end = bounds[:-1], bounds[1:]
        self.ok = np.ones(len(payloads), bool)

    def integers(self, dtype: str) -> pa.Array:
        value = self._zigzag_varint()
        self.ok &= value == value.astype(dtype)
        return pa.array(value.astype(dtype))

    def floats(self, dtype: str) -> pa.Array:
        width = np.dtype(dtype).itemsize
        start = self._advance(width)
        return pa.array(
            self._bytes[start[:, None] + np.arange(width)].view(dtype).ravel()
        )

    def timestamps(self) -> pa.Array:
        millis = self._varint_between(_FIRST_MILLIS, _LAST_MILLIS)
        return pa.array(millis * 1000, pa.timestamp("us", "UTC"))

    def enums(self, symbols: Sequence[str]) -> pa.Array:
        return pa.array(symbols).take(self._varint_between(0, len(symbols) - 1))

    def strings(self) -> pa.Array:
        start = self._advance(self._zigzag_varint())
        # View the buffer as alternating values and gaps, then keep the values.
        offsets = np.append(np.column_stack([start, self._at]), len(self._bytes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        values = segments.take(np.arange(0, len(segments), 2))
        is_valid_utf8 = pc.match_substring_regex(values, _UTF8)
        self.ok &= is_valid_utf8.to_numpy(zero_copy_only=False)
        return pc.if_else(is_valid_utf8, values, b"").cast(pa.string())

    def _advance(self, size: np.ndarray | int) -> np.ndarray:
        start = self._at
        self.ok &= (size >= 0) & (size <= self._end - start)
        self._at = start + np.where(self.ok, size, 0)
        return start

    def _varint_between(self, min_value: int, max_value: int) -> np.ndarray:
        value = self._zigzag_varint()
        self.ok &= (min_value <= value) & (value <= max_value)
        return value.clip(min_value, max_value)

    def _zigzag_varint(self) -> np.ndarray:
        first_byte = self._bytes[self._at]
        bits = (first_byte & 0x7F).astype(np.uint64)
        size = np.ones(len(first_byte), np.int64)
        pending_rows = np.flatnonzero(first_byte >= 0x80)
        for index in range(1, _MAX_VARINT_BYTES):
            byte = self._bytes[self._at[pending_rows] + index]
            bits[pending_rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * index
            )
            size[pending_rows] += 1
            if index == _MAX_VARINT_BYTES - 1:
                self.ok[pending_rows[byte > 1]] = False
            pending_rows = pending_rows[byte >= 0x80]
        self._advance(size)
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )


_READERS = {
    "string": _BatchDecoder.strings,
    "timestamp": _BatchDecoder.timestamps,
    "integer": partial(_BatchDecoder.integers, dtype="int32"),
    "long": partial(_BatchDecoder.integers, dtype="int64"),
    "float": partial(_BatchDecoder.floats, dtype="<f4"),
    "double": partial(_BatchDecoder.floats, dtype="<f8"),
}


def decode_record(
    payload: Column,
    schema: StructType,
    enums: Mapping[str, Sequence[str]] | None = None,
) -> Column:
    """Decode the Avro record at the start of `payload` into a struct, or return null if it is invalid.

    `schema` lists required fields in wire order, with timestamps encoded as epoch milliseconds. `enums` maps
    index-encoded string fields to their symbols. A record is invalid if it is truncated or contains a negative
    length, invalid UTF-8, a number that overflows its type, an unknown enum index or a timestamp outside
    years 1 to 9999. Trailing bytes after the last field are ignored.
    """
    if unsupported := {field.dataType.typeName() for field in schema} - set(_READERS):
        raise ValueError(f"cannot decode Avro fields of type {sorted(unsupported)}")
    readers = {field.name: _READERS[field.dataType.typeName()] for field in schema}
    readers |= {
        name: partial(_BatchDecoder.enums, symbols=symbols)
        for name, symbols in (enums or {}).items()
    }

    @F.arrow_udf(schema)
    def unpack_avro(payloads: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(payloads)
        columns = [read(decoder) for read in readers.values()]
        return pa.StructArray.from_arrays(
            columns, list(readers), mask=pa.array(~decoder.ok)
        )

    return unpack_avro(payload)
