"""Plain-Python models of the pet JSON rules, used as brute-force references."""

from __future__ import annotations

import json
import re

SCHEMA = (("id", "int"), ("nombre", "string"), ("edad", "int"), ("tamano", "string"))
VALUE_COLUMNS = (("nombre", "string"), ("edad", "int"), ("tamano", "string"))
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _obj(value):
    if value is None:
        return None
    try:
        o = json.loads(value)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _to_int(text):
    if text is None or not _INT.match(text):
        return None
    n = int(text)
    return n if -(2**31) <= n < 2**31 else None


def lenient(value):
    """(parsed, {column: value}) of the lenient typed reading."""
    o = _obj(value)
    if o is None:
        return False, {n: None for n, _ in VALUE_COLUMNS}
    out = {}
    for name, dtype in VALUE_COLUMNS:
        hit = next((v for k, v in o.items() if k.lower() == name), None)
        t = _text(hit)
        out[name] = t if dtype == "string" else _to_int(t)
    return True, out


def reason(value, allow_extra=False):
    """First failure of the strict schema check, or None."""
    if value is None:
        return "null"
    o = _obj(value)
    if o is None:
        return "malformed"
    names = [n for n, _ in SCHEMA]
    for n in names:
        if n not in o:
            return f"missing:{n}"
    if not allow_extra:
        extra = sorted(k for k in o if k not in names)
        if extra:
            return f"unknown:{extra[0]}"
    for n, t in SCHEMA:
        v = o[n]
        if t == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        else:
            ok = isinstance(v, str)
        if not ok:
            return f"type:{n}"
    return None
