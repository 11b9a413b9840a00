"""Numpy arrays that tasks hand on: packed in a row, or stored in a shared folder and mapped into memory.

A stored array gets a name of its own at each attempt to write it, and only
the names that successful tasks return are ever read.  A task that is
repeated after the loss of an executor therefore harms nothing.
"""

from __future__ import annotations

import ctypes
import pickle
import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs


def pack(values: np.ndarray) -> bytes:
    """Integers, compressed well if their high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T)
    used = int(np.flatnonzero(planes.any(axis=1)).max(initial=-1)) + 1
    body = planes[:used].tobytes()
    head = np.array([len(values), used], "<i8").tobytes()
    return head + (pa.compress(body, codec="zstd", asbytes=True) if body else b"")


def unpack(data: bytes) -> np.ndarray:
    n, used = (int(x) for x in np.frombuffer(data[:16], "<i8"))
    planes = np.zeros((8, n), np.uint8)
    if used and n:
        body = pa.decompress(data[16:], decompressed_size=n * used, codec="zstd", asbytes=True)
        planes[:used] = np.frombuffer(body, np.uint8).reshape(used, n)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    """As ``pack``, for ascending unsigned integers: their gaps are stored."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def total_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs or the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    first = np.flatnonzero(new)
    if counts is None:
        return keys[first], np.diff(first, append=len(keys)).astype(np.uint64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Totals:
    """Counts by key of one task, summed whenever ``most`` entries have gathered."""

    def __init__(self, most: int = 1 << 22):
        self.most, self.parts, self.size = most, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.parts.append(total_by_key(keys, counts))
        self.size += len(self.parts[-1][0])
        if self.size >= self.most:
            self.parts = [self.result()]
            self.size = len(self.parts[0][0])
            self.most = max(self.most, 2 * self.size)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        if len(self.parts) == 1:
            return self.parts[0]
        return total_by_key(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))


def located(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location, and the path there."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location)


def store(folder: str, values: np.ndarray) -> str:
    """Write an array into a folder that all workers share; returns its location."""
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    return f"{folder}/{name}"


def mapped(location: str, dtype) -> np.ndarray:
    """A stored array, mapped into memory: the system loads the pages in use and may drop them again.

    From a folder that isn't mounted, the file is first copied to a nameless
    local one, which vanishes with the mapping.
    """
    system, path = located(location)
    if not system.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def publish(folder: str, value: object) -> str:
    """Store an object with its arrays apart, so that workers share one copy of them in memory; returns its location."""
    buffers: list[pickle.PickleBuffer] = []
    body = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    names = [store(folder, np.frombuffer(b.raw(), np.uint8)) for b in buffers]
    return store(folder, np.frombuffer(pickle.dumps((body, names)), np.uint8))


@lru_cache(maxsize=1)
def published(location: str) -> object:
    """A published object, opened once for each Python worker; its arrays can't be written."""
    body, names = pickle.loads(mapped(location, np.uint8).tobytes())
    return pickle.loads(body, buffers=[mapped(name, np.uint8) for name in names])


def release_memory() -> None:
    """Give the memory of arrays that are gone back to the system.

    A Python worker lives on after its task, and would otherwise keep it
    beside all that the tasks after it need.
    """
    pa.default_memory_pool().release_unused()
    # Not every C library has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
