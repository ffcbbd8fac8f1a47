"""Lossless JSON text handling for stored documents.

Documents must survive a rewrite as the same JSON value: key order, nulls,
non-ASCII text, 42-digit integers and number literals such as ``1.50`` or
``1e3`` all stay as written. Python's ``json`` keeps the first four. For
numbers, a ``parse_float`` hook keeps a literal whose float form would print
differently as a :class:`RawNumber`; only documents holding one go through the
slower exact writer, the rest use the C encoder.
"""

from __future__ import annotations

import json
import zlib
from decimal import Decimal

# Reasons a stored document cannot be read.
NULL = "null"
CORRUPT = "corrupt"
NOT_OBJECT = "not_object"


class RawNumber:
    """A JSON number literal kept exactly as written."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text

    def __eq__(self, other):
        return isinstance(other, RawNumber) and other.text == self.text

    def __hash__(self):
        return hash(self.text)

    def __repr__(self):
        return self.text

    def as_decimal(self) -> Decimal:
        return Decimal(self.text)


class BadDocument(Exception):
    """A document that cannot be read or has the wrong shape."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    """Parse JSON text; returns ``(value, exact)`` where ``exact`` tells that a
    number literal needs the exact writer to keep its text."""
    raw = []

    def keep_float(literal):
        number = float(literal)
        if repr(number) == literal:
            return number
        raw.append(True)
        return RawNumber(literal)

    def keep_int(literal):
        # Python reads -0 as 0 and refuses integers of more than a few thousand digits
        if literal != "-0" and len(literal) < 1000:
            return int(literal)
        raw.append(True)
        return RawNumber(literal)

    value = json.loads(text, parse_float=keep_float, parse_int=keep_int, parse_constant=_reject_constant)
    return value, bool(raw)


_encode_str = json.encoder.encode_basestring
_encode_ascii = json.encoder.encode_basestring_ascii


def _write_exact(value, out: list, enc=_encode_str) -> None:
    if isinstance(value, dict):
        out.append("{")
        first = True
        for key, item in value.items():
            if not first:
                out.append(",")
            first = False
            out.append(enc(key))
            out.append(":")
            _write_exact(item, out, enc)
        out.append("}")
    elif isinstance(value, list):
        out.append("[")
        for i, item in enumerate(value):
            if i:
                out.append(",")
            _write_exact(item, out, enc)
        out.append("]")
    elif isinstance(value, RawNumber):
        out.append(value.text)
    elif isinstance(value, str):
        out.append(enc(value))
    else:
        out.append(json.dumps(value, allow_nan=False))


def dumps(value, exact: bool = False, ascii_only: bool = False) -> str:
    """Compact JSON text with non-ASCII characters written as they are.

    ``ascii_only`` escapes them instead; it is needed only for text holding
    unpaired surrogates (from ``\\ud800``-style escapes), which UTF-8 cannot carry.
    """
    if not exact:
        return json.dumps(value, ensure_ascii=ascii_only, separators=(",", ":"), allow_nan=False)
    out: list[str] = []
    _write_exact(value, out, _encode_ascii if ascii_only else _encode_str)
    return "".join(out)


def serialize(value, compressed: bool) -> bytes:
    """A parsed document back to stored bytes, exact number text kept."""
    for exact in (False, True):
        try:
            text = dumps(value, exact)
        except TypeError:
            continue
        try:
            return text_to_blob(text, compressed)
        except UnicodeEncodeError:
            return text_to_blob(dumps(value, exact, ascii_only=True), compressed)
    raise TypeError("document holds a value JSON cannot carry")


def kind(value) -> str:
    """The JSON kind of a parsed value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float, RawNumber)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def inflate(blob: bytes) -> bytes:
    """Inflate a complete zlib stream; a truncated or damaged one is corrupt."""
    inflater = zlib.decompressobj()
    try:
        data = inflater.decompress(blob)
    except zlib.error as exc:
        raise BadDocument(CORRUPT) from exc
    if not inflater.eof:
        raise BadDocument(CORRUPT)
    return data


def deflate(data: bytes, level: int = 6) -> bytes:
    """A complete zlib stream."""
    return zlib.compress(data, level)


def blob_to_text(blob: bytes | None, compressed: bool) -> str:
    """Stored bytes to text: inflate when compressed, then strict UTF-8."""
    if blob is None:
        raise BadDocument(NULL)
    data = inflate(blob) if compressed else blob
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise BadDocument(CORRUPT) from exc


def text_to_blob(text: str, compressed: bool) -> bytes:
    """Text to stored bytes: UTF-8, deflated when ``compressed``."""
    data = text.encode("utf-8")
    return deflate(data) if compressed else data


def read_object(blob: bytes | None, compressed: bool):
    """Decode a stored document that must be a JSON object.

    Returns ``(object, exact)``; raises :class:`BadDocument` with reason
    ``null``, ``corrupt`` or ``not_object``.
    """
    text = blob_to_text(blob, compressed)
    try:
        value, exact = loads(text)
    except (ValueError, RecursionError) as exc:
        raise BadDocument(CORRUPT) from exc
    if not isinstance(value, dict):
        raise BadDocument(NOT_OBJECT)
    return value, exact


def scalar_text(value) -> str:
    """The text of a JSON scalar: a string as is, a number or boolean as written."""
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, RawNumber):
        return value.text
    return json.dumps(value)


def difference(old, new):
    """What turns ``new`` back into ``old``: None when nothing does, key order and number text included.

    A one-element list replaces the value whole. An object holds the differing
    ``values`` (of an object's keys or an array's places) and, where they
    changed, the object's ``keys`` in order.
    """
    if isinstance(old, dict) and isinstance(new, dict):
        values = {k: difference(v, new[k]) if k in new else [v] for k, v in old.items()}
        patch = {"values": {k: v for k, v in values.items() if v is not None}}
        if list(old) != list(new):
            patch["keys"] = list(old)
        return patch if patch["values"] or "keys" in patch else None
    if isinstance(old, list) and isinstance(new, list) and len(old) == len(new):
        values = {str(k): difference(a, b) for k, (a, b) in enumerate(zip(old, new))}
        values = {k: v for k, v in values.items() if v is not None}
        return {"values": values} if values else None
    same = type(old) is type(new) and (old == new if not isinstance(old, float) else repr(old) == repr(new))
    return None if same else [old]


def restore(new, patch):
    """The value that :func:`difference` was taken from."""
    if patch is None:
        return new
    if isinstance(patch, list):
        return patch[0]
    values = patch["values"]
    if isinstance(new, list):
        return [restore(v, values.get(str(k))) for k, v in enumerate(new)]
    return {k: restore(new.get(k), values.get(k)) for k in patch.get("keys", new)}
