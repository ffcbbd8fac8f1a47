"""Value rules shared by property constants, mapping checks and field edits.

Every rule here is a small pure function. They are used in two places: on the
Spark driver, to check and parse the constants of a mapping once before any job
runs, and inside the document kernels on the executors.
"""

from __future__ import annotations

import datetime as _dt
import json
import re

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# The value kinds a property row or a field edit can declare.
STRING = "string_value"
BOOLEAN = "boolean_value"
INTEGER = "integer_value"
DATE = "date_value"
JSON = "json_value"
LIST = "list_of_string_value"
VALUE_TYPES = (STRING, BOOLEAN, INTEGER, DATE, JSON, LIST)

# Property rows hold one of these four columns; when several constants are
# given, the first present in this order is the one stored.
PROPERTY_VALUE_ORDER = (STRING, BOOLEAN, INTEGER, DATE)

_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_ISO_DATETIME = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
)


class BadValue(ValueError):
    """A constant or stored value that cannot be turned into the declared kind."""


def is_blank(text: str | None) -> bool:
    """True when the text is empty after stripping characters up to U+0020.

    This is the JVM's ``String.trim`` notion of blank: a tab or a newline is
    blank, a no-break space is not. Python's ``str.strip`` and Spark's ``trim``
    both differ from it.
    """
    if text is None:
        return True
    return all(ord(ch) <= 0x20 for ch in text)


def normalize_type(value_type: str | None) -> str | None:
    """Value kind names are matched without regard to letter case."""
    return None if value_type is None else value_type.strip().lower()


def parse_int32(text: str) -> int:
    """Signed 32-bit decimal text with no blanks, e.g. ``-12`` or ``+7``."""
    if not isinstance(text, str) or not _INT_TEXT.fullmatch(text):
        raise BadValue(f"not a 32-bit integer: {text!r}")
    value = int(text)
    if value < INT32_MIN or value > INT32_MAX:
        raise BadValue(f"integer out of 32-bit range: {text!r}")
    return value


def parse_bool_text(value: object) -> bool:
    """Only ``true`` in any letter case is true; any other text is false.

    A real boolean is taken as it is.
    """
    if isinstance(value, bool):
        return value
    return isinstance(value, str) and value.lower() == "true"


def parse_iso_datetime(text: str) -> _dt.datetime:
    """ISO 8601 date and time, ``T`` or space between, 24-hour clock, no zone."""
    if not isinstance(text, str):
        raise BadValue(f"not a date: {text!r}")
    m = _ISO_DATETIME.fullmatch(text)
    if not m:
        raise BadValue(f"not an ISO date and time: {text!r}")
    year, month, day, hour, minute = (int(m.group(i)) for i in range(1, 6))
    second = int(m.group(6) or 0)
    micro = int((m.group(7) or "0").ljust(6, "0")[:6])
    try:
        return _dt.datetime(year, month, day, hour, minute, second, micro)
    except ValueError as exc:
        raise BadValue(f"not a valid date and time: {text!r}") from exc


def as_text(value: object) -> str | None:
    """Mapping arguments are text; JSON numbers and booleans count as their text."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def property_constant(properties: dict) -> tuple[str, object]:
    """Pick and parse the stored constant of a property add.

    Returns ``(column, value)`` for the first of string, boolean, integer and
    date value that is given. Raises when none is given or it does not parse.
    """
    for column in PROPERTY_VALUE_ORDER:
        if column in properties and properties[column] is not None:
            raw = properties[column]
            if column == STRING:
                return column, as_text(raw)
            if column == BOOLEAN:
                return column, parse_bool_text(raw)
            if column == INTEGER:
                if isinstance(raw, int) and not isinstance(raw, bool):
                    raw = str(raw)
                return column, parse_int32(raw)
            return column, parse_iso_datetime(as_text(raw))
    raise BadValue("no string_value, boolean_value, integer_value or date_value given")
