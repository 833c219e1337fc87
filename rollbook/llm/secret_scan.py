"""Secrets inside whole texts, with structural confirmation.

Three base kinds come from their written form alone: assignments, access key
ids and long hex strings.  Further kinds are reported only once the
candidate's content has been decoded and parses as what it seems to be:

* ``jwt``: a signed token whose header is JSON that names an algorithm;
* ``pem``: a private key block whose base64 body is a private key in DER or
  OpenSSH form, or is encrypted as its header lines say;
* ``key64``, ``keyhex``: a bare base64 run, or a hex run in either case, that
  holds the same; a base64 run may also hold a whole private key block.

Public keys and certificates are no secrets.

The body of a private key block may stand in a JSON string or source code, with
its line breaks, slashes and padding escaped.

A DER structure counts only if its nested lengths fill it to the last byte.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import slices

#: All kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "jwt", "pem", "key64", "keyhex")

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Hex runs that are decoded besides those of HEX: a key in one case can stand right after a letter in the other.
MORE_HEX = (re.compile(r"[0-9A-F]{24,}"), re.compile(r"[0-9A-Fa-f]{24,}"))
JWT = re.compile(r"eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]+")
ENCRYPTED = r"(?:\s|\\+[nrt]){1,8}Proc-Type: 4,ENCRYPTED(?:\s|\\+[nrt]){1,8}DEK-Info: [A-Z0-9-]+,[0-9A-Fa-f]+"
PEM = re.compile(rf"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----({ENCRYPTED})?((?:[A-Za-z0-9+/=\s]|\\+(?:[nrt/]|u003[dD]))+)-----END \1-----")
#: What an escaped body has in place of blanks and padding, and the backslashes before its slashes.
ESCAPED = re.compile(r"\\+(?:[nrt]|u003[dD])?")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: How the base64 forms of an OpenSSH private key and of a private key block begin.
OPENINGS = ("b3BlbnNzaC1rZXktdjE", "LS0tLS1CRUdJTi")

#: DER tags that may stand in a key structure: whole numbers, strings, null,
#: object ids and the constructed and context-specific kinds around them.
DER_LEAVES = frozenset({0x02, 0x03, 0x04, 0x05, 0x06, 0x0C, 0x13, 0x80, 0x81, 0x82})
DER_NESTED = frozenset({0x30, 0x31, 0xA0, 0xA1, 0xA2, 0xA3})


def decode64(text: str) -> bytes:
    """Standard or URL-safe base64, with or without padding; b"" if it is neither."""
    body = text.rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_der(data: bytes) -> bool:
    """Whether data is one DER sequence, at least two fields long, whose nested lengths add up."""
    if data[:1] != b"\x30":
        return False
    fields, ends = 0, [len(data)]
    at = 0
    while at < len(data):
        if at + 2 > ends[-1]:
            return False
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            width = size - 0x80
            if width > 4 or at + width > ends[-1]:
                return False
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        elif size == 0x80:
            return False
        if at + size > ends[-1] or len(ends) == 1 and at + size != len(data):
            return False
        if tag in DER_NESTED:
            ends.append(at + size)
        elif tag in DER_LEAVES and len(ends) > 1:
            fields, at = fields + 1, at + size
        else:
            return False
        while len(ends) > 1 and at == ends[-1]:
            ends.pop()
    return fields >= 2 and len(ends) == 1


def is_private(data: bytes) -> bool:
    """Whether data is a private key, in DER or OpenSSH form.

    In DER a private key begins with its version, a number of one byte; an
    encrypted one is its method followed by a string.  Public keys begin with a
    long number, or end in a bit string.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if not is_der(data):
        return False
    at = 2 + max(0, data[1] - 0x80)
    if data[at] != 0x30:
        return data[at : at + 2] == b"\x02\x01"
    width = max(0, data[at + 1] - 0x80)
    size = int.from_bytes(data[at + 2 : at + 2 + width], "big") if width else data[at + 1]
    return data[at + 2 + width + size : at + 3 + width + size] == b"\x04"


def is_key_block(block: re.Match) -> bool:
    """Whether the body of a private key block holds a private key, or whole cipher blocks if it is encrypted."""
    body = decode64("".join(ESCAPED.sub("", block[3]).split()))
    return len(body) >= 16 and len(body) % 8 == 0 if block[2] else is_private(body)


def key_in(run: str) -> int | None:
    """Where a private key begins that ends with a base64 run: at its start, or after a slash of a path before it."""
    size = len(run.rstrip("="))
    for at in (0, *(m.end() for m in re.finditer("/", run))):
        if run.startswith(OPENINGS, at):
            body = decode64(run[at:])
            if is_private(body) or any(map(is_key_block, PEM.finditer(body.decode("latin-1")))):
                return at
        elif run.startswith("M", at):
            # The length that a DER structure states has to fit before all of it is decoded.
            head = decode64(run[at : at + 8])
            width = max(0, head[1] - 0x80) if len(head) == 6 else 5
            stated = 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])
            if width <= 4 and stated == (size - at) * 3 // 4 and is_private(decode64(run[at:])):
                return at
    return None


def is_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names an algorithm."""
    try:
        header = json.loads(decode64(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_hex_key(text: str) -> bool:
    """Whether a hex run is a private key."""
    return text.startswith("30") and len(text) % 2 == 0 and is_private(bytes.fromhex(text))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; positions in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += {(m.start(), 6, m.end()) for pattern in (HEX, *MORE_HEX) for m in pattern.finditer(text) if is_hex_key(m[0])}
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in JWT.finditer(text) if is_token(m[0])]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 4, m.end()) for m in PEM.finditer(text) if is_key_block(m)]
    for m in BASE64.finditer(text):
        at = key_in(m[0])
        if at is not None:
            found.append((m.start() + at, 5, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and ``secrets``, an array of (start, end, kind).

    A null text counts as empty and has no secrets.  Repeated rows stay
    repeated, and columns other than doc_id and text are not looked at.
    """

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, type=kind)], ["doc_id", "secrets"])

    of = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {of}, secrets array<struct<start: long, end: long, kind: string>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per base kind, a hash of the base spans, and all spans as text."""

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def of(*kinds):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    base = of(*KINDS[:3])
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
