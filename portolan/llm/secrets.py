"""Secrets in text: pattern matches, and encoded keys confirmed by their structure.

Assignments (``password = ...``), cloud access ids and long hex runs are
reported from their pattern alone.  Base64 and hex runs that might hold a key
are decoded first and reported only if the bytes parse: a DER private key
whose nested lengths fill the candidate exactly, an OpenSSH key whose
length-prefixed fields do, or a signed token whose header names an algorithm.

One row per input row, in one pass without a shuffle.  A null text has no
secrets; repeated rows and null ids are scanned like any other row.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from portolan.llm.documents import open_table, whole_text

KINDS = ["assign", "access", "hex", "signed_token", "private_key"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_PEM = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END (?:[A-Z]+ )?PRIVATE KEY-----")
# DER sequences start with byte 0x30, in base64 "M" and one of A to P; the other start is "openssh-key-v1".
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{38,}={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def _is_der_private_key(data: bytes) -> bool:
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    fields = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if tags[:1] != [_INTEGER] or fields[0][1] not in (b"\0", b"\1"):
        return False
    if len(tags) >= 9 and set(tags[:9]) == {_INTEGER}:  # RSA: version, modulus, exponents, primes, coefficients
        return True
    if tags[1:3] == [_SEQUENCE, _OCTETS]:  # any algorithm, named by its object id
        return [tag for tag, _ in der_items(fields[1][1]) or []][:1] == [_OBJECT_ID]
    return tags[1:2] == [_OCTETS] and len(fields[1][1]) >= 20  # elliptic curve


def _is_openssh_private_key(data: bytes) -> bool:
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)

    def field() -> bytes | None:
        nonlocal at
        end = at + 4 + int.from_bytes(data[at:at + 4], "big")
        value, at = (data[at + 4:end] if at + 4 <= len(data) and end <= len(data) else None), end
        return value

    if any(field() is None for _ in range(3)):  # cipher, key derivation and its options
        return False
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    return 1 <= keys <= 16 and all(field() is not None for _ in range(keys + 1)) and at == len(data)


def is_private_key(data: bytes) -> bool:
    return _is_der_private_key(data) or _is_openssh_private_key(data)


def _decoded(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if "-" in text or "_" in text else None, validate=True)
    except binascii.Error:
        return b""


def _is_signed_token(text: str) -> bool:
    header, payload, _ = text.split(".")
    try:
        header, payload = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in code points, by start, then by position of the kind in ``KINDS``."""
    spans = {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6}
    spans |= {(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20}
    spans |= {(m.start(), 2, m.end()) for m in _HEX.finditer(text)}
    spans |= {(m.start(), 3, m.end()) for m in _SIGNED.finditer(text) if _is_signed_token(m[0])}
    spans |= {(m.start(), 4, m.end()) for m in _PEM.finditer(text) if is_private_key(_decoded(m[1]))}
    inside = [(start, end) for start, kind, end in spans if kind == 4]
    for pattern, decode in ((_BASE64, _decoded), (_HEX_KEY, lambda x: bytes.fromhex(x[:len(x) // 2 * 2]))):
        spans |= {(m.start(), 4, m.end()) for m in pattern.finditer(text)
                  if not any(a <= m.start() < b for a, b in inside) and is_private_key(decode(m[0]))}
    return sorted(spans)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@F.arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())))
def find_secrets(texts: pa.Array) -> pa.Array:
    """Array of ``kind, start, end`` (end exclusive) for each text."""
    return pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(text.as_py() or "")]
                     for text in texts], _SPANS)


def secret_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts by kind, digest of the pattern matches and the list of all spans."""
    found = documents.select("doc_id", find_secrets(whole_text()).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda kinds: F.concat_ws(",", F.transform(
        F.filter("found", lambda x: x["kind"].isin(kinds)), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(KINDS[:3]), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"))


def secret_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return secret_report(open_table(spark, folder))
