"""Avro bodies of one writer schema, decoded field by field for a whole Arrow batch.

A schema becomes a plan once: one step for each field, which reads that field of all records and moves every record's
position on. Schemas that need a loop inside a record (arrays, maps, unions of several types) have no such plan and are
read record by record.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offsetvault.functions.avro import Reader, decode_framed


class NoPlan(ValueError):
    """The schema can't be read field by field."""


class Bodies:
    """Places in one buffer: the next byte of each body, its end, and whether it turned out unreadable."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, start.copy(), end
        self.bad = start > end

    def skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Where the next ``sizes`` bytes start; bodies without so many are bad, and give the buffer's start."""
        here = self.at[rows]
        short = (sizes < 0) | (sizes > self.end[rows] - here)
        self.bad[rows[short]] = True
        self.at[rows] = np.where(short, self.end[rows], here + sizes)
        return np.where(short, 0, here)


Step = Callable[[Bodies, np.ndarray], pa.Array]


def longs(bodies: Bodies, rows: np.ndarray) -> np.ndarray:
    out, left = np.zeros(len(rows), np.uint64), np.arange(len(rows))
    for shift in range(0, 70, 7):
        own = rows[left]
        byte = bodies.data[bodies.skip(own, 1)]
        if shift == 63:  # only one bit of a 64-bit number is left
            bodies.bad[own[byte > 1]] = True
        out[left] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        left = left[(byte > 0x7F) & ~bodies.bad[own]]
        if not len(left):
            break
    return (out >> np.uint64(1)).view(np.int64) ^ -(out & np.uint64(1)).view(np.int64)


def _number(kind: str) -> Step:
    size = np.dtype(kind).itemsize

    def step(bodies: Bodies, rows: np.ndarray) -> pa.Array:
        start = bodies.skip(rows, size)
        raw = np.ascontiguousarray(bodies.data[start[:, None] + np.arange(size)])
        return pa.array(raw.view(kind).ravel().astype(bool if kind == "u1" else np.float64))

    return step


def _length(bodies: Bodies, rows: np.ndarray) -> pa.Array:
    sizes = longs(bodies, rows)
    bodies.skip(rows, sizes)
    return pa.array(sizes)


def _string(bodies: Bodies, rows: np.ndarray) -> pa.Array:
    sizes = longs(bodies, rows)
    start = bodies.skip(rows, sizes)
    sizes = np.where(bodies.bad[rows], 0, sizes)
    offsets = np.append(0, np.cumsum(sizes))
    data = bodies.data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    text = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return text.cast(pa.large_string())
    except pa.ArrowInvalid:  # some text is no UTF-8
        whole = [t.decode("utf-8", "replace") for t in text.to_pylist()]
        bodies.bad[rows[[w.encode() != t for w, t in zip(whole, text.to_pylist())]]] = True
        return pa.array(whole, pa.large_string())


def _enum(symbols: list[str]) -> Step:
    def step(bodies: Bodies, rows: np.ndarray) -> pa.Array:
        index = longs(bodies, rows)
        wrong = (index < 0) | (index >= len(symbols))
        bodies.bad[rows[wrong]] = True
        return pa.array(symbols, pa.large_string()).take(pa.array(index, mask=wrong))

    return step


def _union(branches: list[Step | None]) -> Step:
    """At most one branch has values; None stands for null."""

    def step(bodies: Bodies, rows: np.ndarray) -> pa.Array:
        index = longs(bodies, rows)
        bodies.bad[rows[(index < 0) | (index >= len(branches))]] = True
        for k, branch in enumerate(branches):
            if branch:
                own = index == k
                return branch(bodies, rows[own]).take(pa.array(np.cumsum(own) - 1, mask=~own))
        return pa.nulls(len(rows))

    return step


def _record(fields: list[tuple[str, Step]]) -> Step:
    return lambda bodies, rows: pa.StructArray.from_arrays([step(bodies, rows) for _, step in fields], [name for name, _ in fields])


def _fixed(size: int) -> Step:
    def step(bodies: Bodies, rows: np.ndarray) -> pa.Array:
        bodies.skip(rows, size)
        return pa.array(np.full(len(rows), size))

    return step


PRIMITIVES: dict[str, Step] = {
    "null": lambda bodies, rows: pa.nulls(len(rows)), "boolean": _number("u1"), "float": _number("<f4"), "double": _number("<f8"),
    "int": lambda bodies, rows: pa.array(longs(bodies, rows)), "long": lambda bodies, rows: pa.array(longs(bodies, rows)),
    "bytes": _length, "string": _string,
}


def plan(schema, named: dict, inside: tuple[str, ...] = ()) -> Step:
    """The step that reads ``schema``; ``inside`` names the records around it."""
    if isinstance(schema, list):
        branches = [None if s in ("null", {"type": "null"}) else plan(s, named, inside) for s in schema]
        if sum(b is not None for b in branches) > 1:
            raise NoPlan("union of several types")
        return _union(branches)
    if isinstance(schema, str):
        if schema in named:
            return plan(named[schema], named, inside)
        if schema in PRIMITIVES:
            return PRIMITIVES[schema]
        raise NoPlan(schema)
    kind = schema["type"]
    if kind in ("record", "error"):
        names = [f["name"] for f in schema["fields"]]
        if schema.get("name") in inside or not names or len(set(names)) < len(names):
            raise NoPlan("record that holds itself, has no fields or repeats a name")
        return _record([(f["name"], plan(f["type"], named, (*inside, schema.get("name")))) for f in schema["fields"]])
    if kind == "enum":
        return _enum(schema["symbols"])
    if kind == "fixed":
        return _fixed(int(schema["size"]))
    return plan(kind, named, inside)


def plans(readers: dict[int, Reader | None]) -> dict[int, Step | None]:
    """The plan of each record schema that has one."""
    out: dict[int, Step | None] = {}
    for sid, reader in readers.items():
        try:
            whole = reader is not None and isinstance(reader.schema, dict) and reader.schema.get("type") == "record"
            out[sid] = plan(reader.schema, reader.named) if whole else None
        except (NoPlan, KeyError, TypeError):
            out[sid] = None
    return out


def decode_batch(values: pa.Array, ids: pa.Array, readers: dict[int, Reader | None], steps: dict[int, Step | None]):
    """Yields (rows, decoded, errors) for the rows of each schema ID: ``decoded`` is a struct array, or a list of Python
    values for schemas without a plan; ``errors`` has null for each row that decoded. Other rows of it mean nothing."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    raw = values.buffers()[2]
    data = np.append(np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8), np.zeros(8, np.uint8))
    offsets = offsets - offsets[0]
    known = pc.and_(ids.is_valid(), values.is_valid()).to_numpy(zero_copy_only=False)
    numbers = ids.fill_null(0).to_numpy(zero_copy_only=False)
    if not known.all():
        rows = np.flatnonzero(~known)
        yield rows, [None] * len(rows), pa.array(["bad_magic"] * len(rows))
    for sid in np.unique(numbers[known]).tolist():
        rows = np.flatnonzero(known & (numbers == sid))
        step = steps.get(sid)
        if step is None:
            found = [decode_framed(v.as_py(), sid, readers) for v in values.take(pa.array(rows))]
            yield rows, [f[0] for f in found], pa.array([f[1] for f in found], pa.string())
            continue
        bodies = Bodies(data, offsets[rows] + 5, offsets[rows + 1])  # after the magic byte and the schema ID
        decoded = step(bodies, np.arange(len(rows)))
        bad = bodies.bad | (bodies.at != bodies.end)
        yield rows, decoded, pa.array(np.where(bad, "decode_failed", ""), pa.string(), mask=~bad)


def json_texts(decoded: pa.StructArray | list, errors: pa.Array) -> pa.Array:
    """Each decoded record as a JSON object; null where there is an error."""
    if isinstance(decoded, list):
        rows = decoded
    else:
        names = [f.name for f in decoded.type]
        rows = (dict(zip(names, row)) for row in zip(*(column.to_pylist() for column in decoded.flatten())))
    return pa.array([json.dumps(row, ensure_ascii=False) if ok else None for row, ok in zip(rows, errors.is_null().to_pylist())], pa.string())


def field(decoded: pa.StructArray | list, errors: pa.Array, name: str, kind: pa.DataType) -> pa.Array:
    """One field of the decoded records as ``kind``; null where there is an error, no such field, or one of another kind."""
    if isinstance(decoded, list):
        return pa.array([d.get(name) if isinstance(d, dict) else None for d in decoded], kind)
    if decoded.type.get_field_index(name) < 0:
        return pa.nulls(len(decoded), kind)
    column = pc.if_else(errors.is_null(), decoded.field(name), None)
    try:
        return column.cast(kind)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(decoded), kind)
