"""Value rules, lossless JSON and single field edits (no Spark)."""

import datetime as dt

import pytest
from remodel.functions import jsontext as J
from remodel.functions import values as V


def test_java_blank():
    assert V.is_blank("") and V.is_blank(" \t\n") and V.is_blank("\x00\x1f")
    assert not V.is_blank(" ") and not V.is_blank(" x ")


@pytest.mark.parametrize("text,ok", [("30", 30), ("-7", -7), ("+5", 5), ("2147483647", 2147483647)])
def test_int32_ok(text, ok):
    assert V.parse_int32(text) == ok


@pytest.mark.parametrize("text", [" 7", "7 ", "1.5", "", "2147483648", "x3", "٣"])
def test_int32_bad(text):
    with pytest.raises(V.BadValue):
        V.parse_int32(text)


@pytest.mark.parametrize("text,want", [("TRUE", True), ("true", True), ("yes", False), ("1", False),
                                       (" true", False), (True, True), (False, False)])
def test_bool_text(text, want):
    assert V.parse_bool_text(text) is want


def test_iso_dates():
    assert V.parse_iso_datetime("2026-07-02T13:30:00") == dt.datetime(2026, 7, 2, 13, 30)
    assert V.parse_iso_datetime("2026-07-02 12:30:00.5") == dt.datetime(2026, 7, 2, 12, 30, 0, 500000)
    for bad in ("2026-07-02", "2026-13-02T00:00:00", "02/07/2026 13:30", "2026-07-02T25:00:00"):
        with pytest.raises(V.BadValue):
            V.parse_iso_datetime(bad)


def test_property_constant_order():
    assert V.property_constant({"integer_value": "30", "string_value": "thirty"}) == ("string_value", "thirty")
    assert V.property_constant({"integer_value": "30"}) == ("integer_value", 30)
    with pytest.raises(V.BadValue):
        V.property_constant({})


def test_lossless_round_trip():
    text = '{"a":1.50,"b":1e3,"c":123456789012345678901234567890123456789012,"d":null,"e":"é","f":[1.5,{"g":-0.0}]}'
    value, exact = J.loads(text)
    assert exact
    assert J.dumps(value, exact=True) == text
    plain, exact2 = J.loads('{"x":1.5,"y":2}')
    assert not exact2 and J.dumps(plain) == '{"x":1.5,"y":2}'


def test_inflate_truncated():
    import zlib
    blob = zlib.compress(b'{"a":1}')
    assert J.blob_to_text(blob, True) == '{"a":1}'
    with pytest.raises(J.BadDocument) as bad:
        J.blob_to_text(blob[:-3], True)
    assert bad.value.reason == "corrupt"
    with pytest.raises(J.BadDocument) as bad:
        J.read_object(zlib.compress(b"[1]"), True)
    assert bad.value.reason == "not_object"


def test_unpaired_surrogates_survive_a_rewrite():
    import zlib
    from remodel.functions import kernels as K
    # A made-up release whose text holds an escaped unpaired surrogate.
    text = '{"phases":[{"tasks":[{"id":"t\\ud800","pythonScript":{"type":"a","s":"\\udc00x"}}]}]}'
    out = K.rewrite(zlib.compress(text.encode()), [1], {1: K.Step(1, "a", "b")}, "release", True)
    assert out["changed"] and not out["rejects"]
    value, _ = J.loads(zlib.decompress(out["content"]).decode("utf-8"))
    assert value["phases"][0]["tasks"][0]["pythonScript"] == {"s": "\udc00x", "type": "b"}
    arrow = K._to_arrow([out], K._arrow(K.REWRITE))
    assert arrow[0]["objects"][0]["task_id"].as_py() == "t���"
