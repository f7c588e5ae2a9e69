"""Decode the record messages of a zipped FIT file into columns, skipping other messages and undocumented fields.

Files are decompressed, validated and decoded in chunks, so memory use does not depend on the uncompressed size.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np

from pacelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

RECORD_MESSAGE = 20
FIT_EPOCH = np.datetime64("1989-12-31T00:00:00", "us")

# Supported record fields from the FIT profile: field number -> (column, dtype, scale, offset).
RECORD_FIELDS = {
    253: ("ts", "u4", 1, 0),
    5: ("distance", "u4", 100, 0),
    3: ("heart_rate", "u1", 1, 0),
    4: ("cadence", "u1", 1, 0),
    73: ("enhanced_speed", "u4", 1000, 0),
    7: ("power", "u2", 1, 0),
    41: ("stance_time", "u2", 10, 0),
    39: ("vertical_oscillation", "u2", 10, 0),
    83: ("vertical_ratio", "u2", 100, 0),
    85: ("step_length", "u2", 10, 0),
    78: ("enhanced_altitude", "u4", 5, 500),
    13: ("temperature", "i1", 1, 0),
    0: ("position_lat", "i4", 1, 0),
    1: ("position_long", "i4", 1, 0),
    2: ("altitude", "u2", 5, 500),
    6: ("speed", "u2", 1000, 0),
    9: ("grade", "i2", 100, 0),
    29: ("accumulated_power", "u4", 1, 0),
    31: ("gps_accuracy", "u1", 1, 0),
    32: ("vertical_speed", "i2", 1000, 0),
    33: ("calories", "u2", 1, 0),
    40: ("stance_time_percent", "u2", 100, 0),
    53: ("fractional_cadence", "u1", 128, 0),
    84: ("stance_time_balance", "u2", 100, 0),
}
TIME_FIELD = 253

# Legacy 16-bit field from older watches -> enhanced 32-bit field it populates when a record lacks the enhanced one.
ENHANCED_FIELD_NUMBERS = {6: 73, 2: 78}

CHUNK_BYTES = 4 << 20
_MAX_MESSAGE_BYTES = 1 + 2 * 255 * 255

# Bit masks for the message header byte.
_LOCAL_TYPE = 0x0F
_DEVELOPER_FIELDS = 0x20
_DEFINITION = 0x40
_COMPRESSED_TIME = 0x80
_TIME_BITS, _NO_TIME = 0x1F, 0xFFFFFFFF

_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptArchiveError(Exception):
    """Raised when an archive is not a ZIP whose first member is a complete FIT file with a valid checksum."""


class _Checksum:
    """Incremental CRC-16/ARC validator.

    Data followed by its CRC, read as a little-endian polynomial, is a multiple of x^16 + x^14 + x + 1.
    Over GF(2), scaling all exponents by a power of two gives a multiple of that divisor. Long division
    can therefore clear half of the bits in a few big-integer steps, instead of looping over bytes.
    """

    def __init__(self) -> None:
        self.remainder = 0
        self._place = 1
        self._pending_bits = 0

    def add(self, data: bytes) -> None:
        """Update the checksum with the next chunk of bytes."""
        self._place, self._pending_bits = self._reduced(
            self._place << self._pending_bits
        ), 8 * len(data)
        chunk_remainder = self._reduced(int.from_bytes(data, "little"))
        for bit in range(self._place.bit_length()):
            self.remainder ^= chunk_remainder * (self._place & 1 << bit)
        self.remainder = self._reduced(self.remainder)

    @staticmethod
    def _reduced(remainder: int) -> int:
        while (degree := remainder.bit_length() - 1) >= 16:
            scale = 1 << ((degree // 16).bit_length() - 1)
            quotient = remainder >> 16 * scale
            remainder ^= (
                (quotient << 16 * scale)
                ^ (quotient << 14 * scale)
                ^ (quotient << scale)
                ^ quotient
            )
        return remainder


def _read_fit_file(member: IO[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Yield message bytes as (chunk, is_last). The ZIP and FIT checksums are verified before the last chunk."""
    checksum = _Checksum()

    def read_exact(length: int) -> bytes:
        if len(data := member.read(length)) < length:
            raise CorruptArchiveError("FIT file is cut off")
        checksum.add(data)
        return data

    header = member.read(12)
    if len(header) < 12 or header[0] not in (12, 14) or header[8:12] != b".FIT":
        raise CorruptArchiveError("first member is no FIT file")
    checksum.add(header)
    read_exact(header[0] - len(header))
    remaining_bytes = int.from_bytes(header[4:8], "little")
    while remaining_bytes > CHUNK_BYTES:
        yield read_exact(CHUNK_BYTES), False
        remaining_bytes -= CHUNK_BYTES
    last_chunk = read_exact(remaining_bytes + 2)
    while member.read(CHUNK_BYTES):
        pass
    if checksum.remainder:
        raise CorruptArchiveError("wrong FIT checksum")
    yield last_chunk[:-2], True


def _read_first_member(content: bytes | None) -> Iterator[tuple[bytes, bool]]:
    if not content:
        raise CorruptArchiveError("no content")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if not archive.infolist():
                raise CorruptArchiveError("ZIP has no member")
            with archive.open(archive.infolist()[0]) as member:
                yield from _read_fit_file(member)
    except _ZIP_ERRORS as error:
        raise CorruptArchiveError(f"unreadable ZIP: {error}") from error


@dataclass(frozen=True)
class _MessageLayout:
    """Data message layout from a definition message: its size and the (number, offset) of each supported field."""

    size: int
    is_record: bool
    byte_order: str
    fields: tuple[tuple[int, int], ...]


def _read_definition(
    buffer: bytes, start: int, has_developer_fields: bool
) -> tuple[_MessageLayout, int]:
    """Parse the definition message at `start` and return its layout and the offset of the next message."""
    byte_order = ">" if buffer[start + 1] == 1 else "<"
    message_number, field_count = struct.unpack_from(
        f"{byte_order}HB", buffer, start + 2
    )
    end = start + 5 + 3 * field_count
    size, field_offsets = 0, {}
    for number, width, _ in struct.iter_unpack("BBB", buffer[start + 5 : end]):
        if (
            number in RECORD_FIELDS
            and width == np.dtype(RECORD_FIELDS[number][1]).itemsize
        ):
            field_offsets[number] = size
        size += width
    if has_developer_fields:
        start, end = end + 1, end + 1 + 3 * buffer[end]
        size += sum(
            width for _, width, _ in struct.iter_unpack("BBB", buffer[start:end])
        )
    return (
        _MessageLayout(
            size,
            message_number == RECORD_MESSAGE,
            byte_order,
            tuple(field_offsets.items()),
        ),
        end,
    )


class _MessageReader:
    """Incremental FIT message parser that tracks the record offsets in the current chunk."""

    def __init__(self) -> None:
        self._messages, self._position = b"", 0
        self._defined: dict[int, _MessageLayout] = {}
        self._starts: dict[_MessageLayout, list[int]] = {}
        # Compressed timestamps hold five bits and are resolved against the most recent timestamp from any message.
        self._stamps: list[tuple[str, int]] = []
        self._completed: dict[int, float] = {}
        self._seconds = np.nan

    def advance(self, chunk: bytes, is_last: bool) -> int:
        """Scan the next chunk and return its record count. Messages that may cross the chunk boundary are deferred."""
        self._settle_time()
        self._messages, self._completed = self._messages[self._position :] + chunk, {}
        try:
            starts_by_layout = self._locate(
                len(self._messages) - (0 if is_last else _MAX_MESSAGE_BYTES)
            )
        except (LookupError, struct.error) as error:
            raise CorruptArchiveError("FIT message is undefined or cut off") from error
        if self._position > len(self._messages):
            raise CorruptArchiveError("last FIT message is cut off")
        self._starts = {
            layout: starts
            for layout, starts in starts_by_layout.items()
            if layout.is_record and starts
        }
        return sum(map(len, self._starts.values()))

    def records(self) -> dict[str, np.ndarray]:
        """Decode the records in the current chunk into column arrays."""
        sorted_starts = np.sort(np.concatenate([[], *self._starts.values()]))
        columns = {
            name: np.full(len(sorted_starts), np.nan)
            for name, *_ in RECORD_FIELDS.values()
        }
        for layout, layout_starts in self._starts.items():
            starts = np.array(layout_starts)
            values = {
                number: self._values_at(starts + offset, number, layout)
                for number, offset in layout.fields
            }
            fallbacks = {
                enhanced: values[legacy]
                for legacy, enhanced in ENHANCED_FIELD_NUMBERS.items()
                if legacy in values
            }
            row_indices = np.searchsorted(sorted_starts, starts)
            for number, field_values in (fallbacks | values).items():
                columns[RECORD_FIELDS[number][0]][row_indices] = field_values
        if self._completed:
            columns["ts"] = np.fromiter(
                map(self._completed.get, sorted_starts, columns["ts"]), float
            )
        columns["ts"] = FIT_EPOCH + columns["ts"].astype("timedelta64[s]")
        return columns

    def _locate(self, end: int) -> dict[_MessageLayout, list[int]]:
        """Return the payload start offsets of the data messages that begin before `end`, grouped by layout."""
        starts_by_layout: dict[_MessageLayout, list[int]] = {}

        def register_layout(
            layout: _MessageLayout,
        ) -> tuple[_MessageLayout, int | None, list[int]]:
            return (
                layout,
                dict(layout.fields).get(TIME_FIELD),
                starts_by_layout.setdefault(layout, []),
            )

        definitions = {
            local_type: register_layout(layout)
            for local_type, layout in self._defined.items()
        }
        buffer, position = self._messages, 0
        while position < end:
            header, position = buffer[position], position + 1
            if header & _COMPRESSED_TIME:
                layout, _, starts = definitions[header >> 5 & 3]
                self._settle_time()
                self._seconds += ((header & _TIME_BITS) - self._seconds) % (
                    _TIME_BITS + 1
                )
                self._completed[position] = self._seconds
            elif header & _DEFINITION:
                layout, position = _read_definition(
                    buffer, position, bool(header & _DEVELOPER_FIELDS)
                )
                (
                    definitions[header & _LOCAL_TYPE],
                    self._defined[header & _LOCAL_TYPE],
                ) = (register_layout(layout), layout)
                continue
            else:
                layout, time_offset, starts = definitions[header & _LOCAL_TYPE]
                if time_offset is not None:
                    self._stamps.append((layout.byte_order, position + time_offset))
            starts.append(position)
            position += layout.size
        self._position = position
        return starts_by_layout

    def _settle_time(self) -> None:
        timestamps = (
            struct.unpack_from(f"{order}I", self._messages, offset)[0]
            for order, offset in reversed(self._stamps)
        )
        self._seconds = next(
            (seconds for seconds in timestamps if seconds != _NO_TIME), self._seconds
        )
        self._stamps.clear()

    def _values_at(
        self, positions: np.ndarray, number: int, layout: _MessageLayout
    ) -> np.ndarray:
        _, type_code, scale, offset = RECORD_FIELDS[number]
        dtype = np.dtype(layout.byte_order + type_code)
        raw_values = np.ndarray(
            len(self._messages) - dtype.itemsize + 1, dtype, self._messages, strides=1
        )[positions]
        return np.where(
            raw_values == np.iinfo(type_code).max, np.nan, raw_values / scale - offset
        )


def count_records(archive: bytes | None) -> int:
    """Validate the entire archive and return its record count. Raise `CorruptArchiveError` if it is invalid."""
    reader = _MessageReader()
    return sum(reader.advance(*chunk) for chunk in _read_first_member(archive))


def read_records(archive: bytes | None) -> Iterator[dict[str, np.ndarray]]:
    """Yield chunks of scaled `RECORD_FIELDS` columns in file order, with NaT or NaN for absent or invalid values."""
    reader = _MessageReader()
    return (
        reader.records()
        for chunk in _read_first_member(archive)
        if reader.advance(*chunk)
    )
