"""A writer for synthetic FIT files, and a slow, simple reference reader for validating the production decoder."""

import io
import struct
import zipfile
from datetime import datetime, timedelta

FIT_EPOCH = datetime(1989, 12, 31)

# Column -> (field number, struct code, scale, offset).
FIELDS = {
    "ts": (253, "I", 1, 0),
    "distance": (5, "I", 100, 0),
    "heart_rate": (3, "B", 1, 0),
    "cadence": (4, "B", 1, 0),
    "enhanced_speed": (73, "I", 1000, 0),
    "power": (7, "H", 1, 0),
    "stance_time": (41, "H", 10, 0),
    "vertical_oscillation": (39, "H", 10, 0),
    "vertical_ratio": (83, "H", 100, 0),
    "step_length": (85, "H", 10, 0),
    "enhanced_altitude": (78, "I", 5, 500),
    "temperature": (13, "b", 1, 0),
}
LEGACY_FIELDS = {
    "enhanced_speed": (6, "H", 1000, 0),
    "enhanced_altitude": (2, "H", 5, 500),
}
EXTRA_FIELDS = {
    "position_lat": (0, "i", 1, 0),
    "position_long": (1, "i", 1, 0),
    "altitude": (2, "H", 5, 500),
    "speed": (6, "H", 1000, 0),
    "grade": (9, "h", 100, 0),
    "accumulated_power": (29, "I", 1, 0),
    "gps_accuracy": (31, "B", 1, 0),
    "vertical_speed": (32, "h", 1000, 0),
    "calories": (33, "H", 1, 0),
    "stance_time_percent": (40, "H", 100, 0),
    "fractional_cadence": (53, "B", 128, 0),
    "stance_time_balance": (84, "H", 100, 0),
}
ALL_FIELDS = FIELDS | EXTRA_FIELDS
INVALID_VALUES = {
    "I": 0xFFFFFFFF,
    "H": 0xFFFF,
    "B": 0xFF,
    "i": 0x7FFFFFFF,
    "h": 0x7FFF,
    "b": 0x7F,
}


def crc(data: bytes) -> int:
    checksum = 0
    for byte in data:
        checksum ^= byte
        for _ in range(8):
            checksum = (checksum >> 1) ^ (0xA001 if checksum & 1 else 0)
    return checksum


def encode_messages(
    records: list[dict],
    byte_order: str = "<",
    local: int = 0,
    number: int = 20,
    extras: bool = False,
) -> bytes:
    """Encode a definition from the first record, then a data message per record. `extras` adds unknown and developer fields."""
    names = list(records[0])
    fields = [
        (ALL_FIELDS[name][0], struct.calcsize(ALL_FIELDS[name][1]), 0) for name in names
    ] + [(140, 3, 0)] * extras
    data = struct.pack(
        f"{byte_order}BBBHB",
        0x40 | 0x20 * extras | local,
        0,
        byte_order == ">",
        number,
        len(fields),
    )
    data += b"".join(map(bytes, fields)) + bytes([1, 0, 2, 0]) * extras
    for record in records:
        data += bytes([local])
        for name in names:
            _, code, scale, offset = ALL_FIELDS[name]
            value = (
                record[name] and (record[name] - FIT_EPOCH).total_seconds()
                if name == "ts"
                else record[name]
            )
            data += struct.pack(
                byte_order + code,
                (
                    INVALID_VALUES[code]
                    if value is None
                    else round((value + offset) * scale)
                ),
            )
        data += b"\x40" * 5 * extras
    return data


def make_fit_file(body: bytes, header_length: int = 14) -> bytes:
    header = struct.pack("<BBHI4s", header_length, 32, 2100, len(body), b".FIT").ljust(
        header_length, b"\0"
    )
    return header + body + struct.pack("<H", crc(header + body))


def make_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.fit", member)
    return buffer.getvalue()


def make_recording(
    *heart_rates: int, start: datetime = datetime(2025, 3, 14, 7)
) -> bytes:
    records = [
        {"ts": start + timedelta(minutes=i), "heart_rate": rate}
        for i, rate in enumerate(heart_rates)
    ]
    return make_zip(make_fit_file(encode_messages(records) if records else b""))


def _decode_value(
    name: str, code: str, scale: int, offset: int, raw_bytes: bytes, byte_order: str
) -> float | datetime | None:
    (raw_value,) = struct.unpack(byte_order + code, raw_bytes)
    if raw_value == INVALID_VALUES[code]:
        return None
    return (
        FIT_EPOCH + timedelta(seconds=raw_value)
        if name == "ts"
        else raw_value / scale - offset
    )


def reference_read_records(content: bytes | None) -> list[dict] | None:
    """Decode an archive's records one message at a time. Return None if the archive or its FIT file is invalid."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            data = archive.read(archive.infolist()[0])
    except (zipfile.BadZipFile, IndexError):
        return None
    if (
        data[8:12] != b".FIT"
        or len(data) != data[0] + int.from_bytes(data[4:8], "little") + 2
        or crc(data)
    ):
        return None
    stream = io.BytesIO(data[data[0] : -2])
    definitions = {}
    records = []
    last_ts = None
    while header := stream.read(1):
        if header[0] & 0xC0 == 0x40:
            byte_order = "<>"[stream.read(2)[1]]
            message_number, field_count = struct.unpack(
                byte_order + "HB", stream.read(3)
            )
            fields = [tuple(stream.read(3)[:2]) for _ in range(field_count)]
            if header[0] & 0x20:
                fields += [(None, stream.read(3)[1]) for _ in range(stream.read(1)[0])]
            definitions[header[0] & 0x0F] = message_number, byte_order, fields
        else:
            is_compressed = header[0] & 0x80
            message_number, byte_order, fields = definitions[
                header[0] >> 5 & 3 if is_compressed else header[0] & 0x0F
            ]
            raw_fields = {field: stream.read(size) for field, size in fields}
            message = dict.fromkeys(FIELDS) | {
                name: _decode_value(name, *encoding, raw_fields[field], byte_order)
                for name, (field, *encoding) in [
                    *LEGACY_FIELDS.items(),
                    *ALL_FIELDS.items(),
                ]
                if len(raw_fields.get(field, b"")) == struct.calcsize(encoding[0])
            }
            if is_compressed and last_ts:
                while (last_ts - FIT_EPOCH).total_seconds() % 32 != header[0] & 0x1F:
                    last_ts += timedelta(seconds=1)
                message["ts"] = last_ts
            last_ts = message["ts"] or last_ts
            if message_number == 20:
                extra = {
                    name: value
                    for name in EXTRA_FIELDS
                    if (value := message.pop(name, None)) is not None
                }
                records.append(message | {"extra": extra})
    return records
