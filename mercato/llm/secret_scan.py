"""Credentials in texts: assigned values, access keys, tokens with checksums, private keys.

One pass of an Aho-Corasick automaton finds all places where a keyword of some
kind stands.  Only there a kind's regular expression is tried, anchored at the
keyword.  Tokens that carry a checksum count only if it is right, so that
examples and random text of the same form stay.  Bare hexadecimal strings have
no keyword; for them the text's characters are mapped to classes, and a run of
enough digits in a row takes the keyword's part.

Matches of one kind never overlap, those of different kinds may.  Each text is
searched whole; a null text is an empty one and holds nothing.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercato.llm import text as tx

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(c for c in BASE62 if c not in "0OIl")
HEX_DIGITS = 24

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"


def ends_with_crc32(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of those between the prefix and them."""
    body, given = token.partition(b"_")[2][:-6], token[-6:].decode()
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == given


def base58_checks(token: bytes) -> bool:
    """Whether the last four of the bytes written in base 58 begin the double SHA-256 of the others."""
    value = 0
    for c in token.decode():
        value = value * 58 + BASE58.index(c)
    data = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def names_algorithm(token: bytes) -> bool:
    """Whether the part before the first dot is a JSON object that names a signature algorithm."""
    header = token.partition(b".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(header + b"=" * (-len(header) % 4)))
    except (ValueError, TypeError):
        return False


def holds_key(block: bytes) -> bool:
    """Whether the block's body decodes to a key: a DER sequence of the stated length, or an OpenSSH key."""
    try:
        body = binascii.a2b_base64(b"".join(block.split(b"-----")[2].split()), strict_mode=True)
    except binascii.Error:
        return False
    if body.startswith(b"openssh-key-v1\0"):
        return True
    if len(body) < 2 or body[0] != 0x30:
        return False
    more = body[1] & 0x7F if body[1] & 0x80 else 0
    length = int.from_bytes(body[2 : 2 + more], "big") if more else body[1]
    return len(body) == 2 + more + length


class Kind(NamedTuple):
    """A kind of secret; a match starts at one of its keywords, which are in lower case."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


KINDS = (
    Kind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_DIGITS),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[0-9A-Za-z]{36}"), lambda m: ends_with_crc32(m[0])),
    Kind("npm", ("npm_",), re.compile(rb"npm_[0-9A-Za-z]{36}"), lambda m: ends_with_crc32(m[0])),
    Kind("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}"), lambda m: base58_checks(m[0])),
    Kind("jwt", ("eyj",), re.compile(rb"eyJ[\w-]+\.[\w-]+\.[\w-]+"), lambda m: names_algorithm(m[0])),
    Kind(
        "private_key", ("-----begin ",),
        re.compile(rb"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END ([A-Z]+ )?PRIVATE KEY-----"), lambda m: holds_key(m[0]),
    ),
)
_PLACE = {kind.name: i for i, kind in enumerate(KINDS)}
_IS_HEX = bytes(c in b"0123456789abcdef" for c in range(256))


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind in KINDS:
        for keyword in kind.keywords:
            found.add_word(keyword, (len(keyword), kind))
    found.make_automaton()
    return found


def _matches(data: bytes, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """(text, kind, start, end) in bytes for each secret in the texts that ``bounds`` divides ``data`` into."""
    ends: dict[str, int] = {}

    def match(kind: Kind, start: int) -> Iterator[tuple[int, str, int, int]]:
        text = int(np.searchsorted(bounds, start, "right")) - 1
        found = kind.pattern.match(data, start, int(bounds[text + 1])) if start >= ends.get(kind.name, 0) else None
        if found:
            ends[kind.name] = found.end()
            if kind.valid(found):
                yield text, kind.name, start, found.end()

    # As Latin-1, a character of the searched text is a byte of the original.
    for last, (length, kind) in _automaton().iter(data.lower().decode("latin-1")):
        yield from match(kind, last + 1 - length)
    digits, run, hexadecimal = data.translate(_IS_HEX), b"\1" * HEX_DIGITS, KINDS[_PLACE["hex"]]
    at = digits.find(run)
    while at >= 0:
        yield from match(hexadecimal, at)
        at = digits.find(run, ends["hex"])


def find(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """For each text its secrets (kind, start, end) by start, then kind; places count characters, the end is exclusive."""
    data, bounds = tx.text_bytes(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    found: list[list[tuple[str, int, int]]] = [[] for _ in range(len(bounds) - 1)]
    for text, kind, start, end in _matches(data.tobytes(), bounds):
        found[text].append((kind, start, end))
    for text, spans in enumerate(found):
        if spans:
            first = int(bounds[text])
            characters = np.concatenate(([0], np.cumsum((data[first : bounds[text + 1]] & 0xC0) != 0x80)))
            spans[:] = sorted(((k, int(characters[a - first]), int(characters[b - first])) for k, a, b in spans), key=lambda s: (s[1], _PLACE[s[0]]))
    return found


def _spans(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], SPANS)


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``secrets``: kind, start and end of each.

    No rows are lost, and a column of the input named secrets gives way.
    """
    return tx.with_text_columns(documents, text, f"secrets {SPANS_DDL}", lambda texts: [_spans(find(texts))])


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping ones are replaced together."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with all secrets in the text masked, in the same columns; null texts stay null."""

    def compute(texts: pa.Array) -> list:
        return [pa.array([masked(t, s) if s else t for t, s in zip(texts.to_pylist(), find(texts), strict=True)], pa.string())]

    return tx.with_text_columns(documents, text, f"`{text}` string", compute).select(*documents.columns)
