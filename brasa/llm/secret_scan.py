"""Secret scanning: patterns find candidates, their decoded structure confirms them.

Three plain patterns report assignments (``password=...``), access keys and long hex
strings. Candidates for key material and signed tokens are decoded (base64 or hex) and
reported only if the bytes parse: a private key must be a DER sequence whose nested
lengths add up to the end, or an OpenSSH key of length-prefixed fields, and a signed
token must have a JSON header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.sources.detections import read_table

# Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = PATTERN_KINDS + ("private_key", "signed_token")

# The first letter is spelled out because a fixed set of first letters lets the regex
# engine skip ahead; only ASCII letters match in either case.
_ASSIGN = re.compile(
    r"""[PpSsTtAa](?ai:(?<=p)assword|(?<=p)asswd|(?<=s)ecret|(?<=t)oken|(?<=a)pi_?key)"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# A run of letters is read once, whether or not it turns out to be the first of three parts. At
# the start of a run the header may also begin with a blank or line end before its brace.
_PARTS = r"(?:\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)?+"
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]++" + _PARTS)
_SIGNED_START = re.compile(r"(?<![A-Za-z0-9_-])[eCDI][A-Za-z0-9_-]{15,}+" + _PARTS)
_PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\+[nrt/])+)-----END [A-Z ]*PRIVATE KEY-----")
_ESCAPED = re.compile(r"\\+(?:[nrt]|(?=/))")  # line ends and slashes as JSON and source code write them
_ANY_HEX = re.compile(r"[0-9a-fA-F]{32,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{64,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}+\r?\n)++(?:[A-Za-z0-9+/]{1,76}+={0,2})?+")  # over lines of one width

SPAN_TYPE = "array<struct<start:int,end:int,kind:string>>"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items of DER bytes, or None unless they fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length = int.from_bytes(data[at:at + width])
            at += width
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def _is_der_key(data: bytes) -> bool:
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if len(parts) >= 9 and set(tags[:9]) == {0x02}:  # RSA: version and eight numbers
        return True
    if tags == [0x02] * 6 and parts[0][1] == b"\0":  # DSA: version 0 and five numbers
        return True
    if tags[:3] == [0x02, 0x30, 0x04]:  # PKCS#8: version, algorithm, key
        return (der_items(parts[1][1]) or [(0, b"")])[0][0] == 0x06
    if tags[:2] == [0x30, 0x04] and len(parts) == 2:  # encrypted PKCS#8
        return (der_items(parts[0][1]) or [(0, b"")])[0][0] == 0x06
    return tags[:2] == [0x02, 0x04] and parts[0][1] == b"\x01"  # elliptic curve


def _is_openssh_key(data: bytes) -> bool:
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for field in range(6):  # cipher, key derivation, its options, count, public, private
        if at + 4 > len(data):
            return False
        value = int.from_bytes(data[at:at + 4])
        at += 4 + (value if field != 3 else 0)
    return at == len(data)


def _decoded(text: str) -> bytes:
    text = re.sub(r"\s+", "", text).translate({45: 43, 95: 47}).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def is_private_key(data: bytes) -> bool:
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_token(text: str) -> bool:
    """Whether the first of the dot-separated parts decodes to a header with an algorithm."""
    try:
        header = json.loads(_decoded(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All (start, end, kind) spans of a text in code points, by start and then kind."""
    text = text or ""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    for m in (*_HEX.finditer(text), *_ANY_HEX.finditer(text)):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append((*m.span(), "private_key"))
    found += [(*m.span(), "signed_token") for pattern in (_SIGNED, _SIGNED_START) for m in pattern.finditer(text)
              if "." in m[0] and is_signed_token(m[0])]
    blocks = [m for m in _PEM.finditer(text) if is_private_key(_decoded(_ESCAPED.sub("", m[1])))]
    found += [(*m.span(), "private_key") for m in blocks]
    for m in (*_BASE64.finditer(text), *_WRAPPED.finditer(text)):
        inside = any(b.start() <= m.start() < b.end() for b in blocks)
        encoded = m[0].rstrip("\r\n")
        if not inside and is_private_key(_decoded(encoded)):
            found.append((m.start(), m.start() + len(encoded), "private_key"))
    return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans") -> DataFrame:
    """``docs`` with an array column of the secrets in each whole text.

    A null or empty text has no spans. All columns of ``docs`` stay; one named
    ``spans_col`` is replaced. One narrow pass without a shuffle, so copies and
    frequent sources cost no more than other rows.
    """
    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t)]
                             for t in texts], dtype=object)

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans and
    the list of all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")
    of_kind = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(_listed(of_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.size(of_kind("private_key", "signed_token")).cast("long").alias("n_confirmed"))
