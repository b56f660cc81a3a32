"""Decoding by columns against reading record by record, on made-up bodies, whole and damaged."""

import json
import random
import struct

import pyarrow as pa
import pytest
from offsetvault.functions.avro_columns import decode_batch, field

INNER = {"type": "record", "name": "Inner", "fields": [{"name": "x", "type": "int"}, {"name": "y", "type": ["null", "string"]}]}
FLAT = {"type": "record", "name": "Flat", "fields": [
    {"name": "s", "type": "string"}, {"name": "n", "type": {"type": "long", "logicalType": "timestamp-millis"}}, {"name": "d", "type": "double"},
    {"name": "f", "type": "float"}, {"name": "b", "type": "boolean"}, {"name": "raw", "type": "bytes"}, {"name": "o", "type": ["double", "null"]},
    {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B", "C"]}}, {"name": "four", "type": {"type": "fixed", "name": "F4", "size": 4}},
    {"name": "inner", "type": ["null", INNER]}, {"name": "again", "type": "Inner"}, {"name": "none", "type": "null"}]}
LISTED = {"type": "record", "name": "Listed", "fields": [{"name": "s", "type": "string"}, {"name": "many", "type": {"type": "array", "items": "long"}}]}
ITSELF = {"type": "record", "name": "Node", "fields": [{"name": "s", "type": "string"}, {"name": "next", "type": ["null", "Node"]}]}
SCHEMAS = {1: (json.dumps(FLAT), None), 2: (json.dumps(LISTED), "AVRO"), 3: (json.dumps(ITSELF), None), 4: ("{}", "JSON"), 5: ('"string"', None)}


def number(n):
    z, out = (n << 1) ^ (n >> 63), b""
    while z > 0x7F:
        out, z = out + bytes([z & 0x7F | 0x80]), z >> 7
    return out + bytes([z])


def text(s):
    return number(len(s.encode())) + s.encode()


def body(r, sid):
    word = lambda: "".join(r.choice("aé\"\n漢😀 ") for _ in range(r.randrange(6)))
    if sid == 1:
        inner = lambda: number(r.randrange(-(1 << 31), 1 << 31)) + r.choice([number(0), number(1) + text(word())])
        return b"".join([text(word()), number(r.choice([0, -1, (1 << 63) - 1, -(1 << 63), r.randrange(1 << 40)])), struct.pack("<df?", r.random(), r.random(), r.random() < 0.5),
                         text(word()), r.choice([number(1), number(0) + struct.pack("<d", r.random())]), number(r.randrange(3)), b"abcd", r.choice([number(0), number(1) + inner()]), inner()])
    if sid == 2:
        return text(word()) + r.choice([b"", number(2) + number(5) + number(-5)]) + number(0)
    return text(word()) + (number(0) if sid == 3 else b"")


def framed(r):
    sid = r.choice([1, 1, 1, 1, 2, 3, 4, 5, 9])
    data = bytearray(body(r, sid))
    damage = r.randrange(6)
    if damage == 0 and data:
        data[r.randrange(len(data))] = r.randrange(256)
    elif damage == 1:
        del data[r.randrange(len(data) + 1):]
    elif damage == 2:
        data += b"\x00"
    return sid, b"\x00" + sid.to_bytes(4, "big") + bytes(data)


def test_empty_batch():
    assert not list(decode_batch(pa.array([], pa.binary()), pa.array([], pa.int64()), {}, {}))

