"""Secrets in texts: typical spellings, and keys and tokens that really parse.

Passwords, access keys and long hex strings are found by how they are written.
Private keys and signed tokens are found by structure: each long base64 or hex
string is decoded and reported only if its parts are those of a key or token
and every inner length adds up, so checksums and pictures are left alone.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Kinds found by spelling, then kinds found by structure.
SPELLED = ("assign", "access", "hex")
PARSED = ("private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A text without any of these has no secret of any kind: every key or token
# holds 40 letters of base64 or hex in a row.
_HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_-]{40}"

# Base64 in one piece, or in lines whose breaks may be written as \n.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"
_BASE64 = re.compile(
    rf"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\n))(?:(?:[A-Za-z0-9+/]{{60,76}}{_BREAK})+[A-Za-z0-9+/]{{1,76}}|[A-Za-z0-9+/_-]{{40,}})={{0,2}}"
)
_HEX_BYTES = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){20,}(?![0-9A-Za-z])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]{40,})(?![A-Za-z0-9_.-])")
# Bytes of a signature by the name of its algorithm; RSA signatures vary.
_SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES256K": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def der_parts(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of DER values that fill ``data`` exactly, else a ValueError."""
    parts, at = [], 0
    while at < len(data):
        head = data[at : at + 2]
        if len(head) < 2:
            raise ValueError("cut off")
        tag, size, at = head[0], head[1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4:
                raise ValueError("length")
            size = int.from_bytes(data[at : at + digits], "big")
            at += digits
        if at + size > len(data):
            raise ValueError("longer than its frame")
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def _is_der_key(data: bytes) -> bool:
    """RSA, DSA, elliptic-curve and wrapped private keys."""
    (outer, content), *more = der_parts(data)
    if outer != SEQUENCE or more:
        return False
    parts = der_parts(content)
    tags, version = [tag for tag, _ in parts], parts[0][1] if parts else b""
    if tags == [INTEGER] * 9 or tags == [INTEGER] * 6:
        return version == b"\0"
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return version in (b"\0", b"\1") and der_parts(parts[1][1])[0][0] == OBJECT_ID
    return tags[:2] == [INTEGER, OCTETS] and version == b"\1" and set(tags[2:]) <= {0xA0, 0xA1} and 20 <= len(parts[1][1]) <= 72


def _is_ssh_key(data: bytes) -> bool:
    """The key format of OpenSSH: counted strings up to the last byte."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at, strings = len(magic), 0
    while at < len(data):
        if strings == 3:  # the number of keys stands after cipher, KDF and its options
            at += 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        strings += 1
    return at == len(data) and strings >= 5


def is_private_key(data: bytes) -> bool:
    try:
        return _is_ssh_key(data) or (data[:1] == b"\x30" and _is_der_key(data))
    except (ValueError, IndexError):
        return False


def from_base64(text: str) -> bytes:
    """The bytes of standard or URL-safe base64, with or without its padding."""
    letters = re.sub(r"\\r|\\n|[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    return base64.b64decode(letters + "=" * (-len(letters) % 4)) if len(letters) % 4 != 1 else b""


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether three base64 parts are a JSON header that names its algorithm, a
    JSON object and a signature of that algorithm's length."""
    try:
        head, body = json.loads(from_base64(header)), json.loads(from_base64(payload))
    except (ValueError, RecursionError):
        return False
    if not isinstance(head, dict) or not isinstance(body, dict) or not isinstance(head.get("alg"), str):
        return False
    size = len(from_base64(signature))
    return size == _SIGNATURE_BYTES.get(head["alg"]) or (head["alg"][:2] in ("RS", "PS") and size >= 128)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start, then kind, then end."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    keys = {m.span() for m in _BASE64.finditer(text) if is_private_key(from_base64(m[0]))}
    keys |= {m.span() for m in _HEX_BYTES.finditer(text) if is_private_key(bytes.fromhex(m[0]))}
    found += [(start, 3, end) for start, end in keys]
    found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(*m.groups())]
    return [((*SPELLED, *PARSED)[kind], start, end) for start, kind, end in sorted(found)]


def found_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every document.

    Returns one row per row of ``docs``: the id and ``secrets``, an array of
    ``kind``, ``start`` and ``end`` in characters, end exclusive, in the order
    of the text. Kinds may overlap: a key that is assigned to a password is
    both. A text that is null, empty or without secrets has an empty array;
    repeated rows each get their own row, ids may be null, and other columns
    are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            hints = pc.match_substring_regex(batch.column("text"), _HINT).fill_null(False).to_pylist()
            texts = batch.column("text")
            found = [
                [dict(zip(("kind", "start", "end"), x)) for x in secrets_in(texts[i].as_py())] if hint else []
                for i, hint in enumerate(hints)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "secrets"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"id {id_type}, secrets array<struct<kind string, start long, end long>>")
    return found.withColumnRenamed("id", id_column)
