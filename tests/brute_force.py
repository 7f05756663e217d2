"""Plain-Python statements of the decoding rules, row by row.

They are slow and simple on purpose: the Spark decoders are compared with
them over whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

PAYMENT_KEYS = ["paymentId", "amount", "customerId", "status", "settledAt"]
TRANSACTION_KEYS = ["id", "customerId", "amount", "currency", "status", "createdAt", "settledAt"]

_PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_STRICT_AMOUNT = re.compile(r"-?[0-9]{1,16}(\.[0-9]{1,2})?")
_DATETIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?")
_STRICT_DATETIME = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")

_MISSING = object()


class _Pairs(list):
    """Object members in the order sent, duplicates kept."""


def parse(value):
    """The JSON value of a message text, or ``_MISSING`` when it is not JSON."""
    if value is None:
        return _MISSING
    try:
        return json.loads(value, parse_float=Decimal, parse_int=Decimal,
                          parse_constant=_reject, object_pairs_hook=_Pairs)
    except (ValueError, RecursionError):
        return _MISSING


def _reject(name):
    raise ValueError(name)


def as_object(parsed):
    """Members of an object as a dict (last duplicate wins), or None."""
    if not isinstance(parsed, _Pairs):
        return None
    return dict(parsed)


def _is_number(x) -> bool:
    return isinstance(x, Decimal)


def lenient_string(obj, key):
    x = obj.get(key)
    return x if isinstance(x, str) else None


def lenient_decimal(obj, key, precision):
    x = obj.get(key)
    if _is_number(x):
        d = x
    elif isinstance(x, str) and _PLAIN.fullmatch(x):
        d = Decimal(x)
    else:
        return None
    try:
        d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** (precision - 2):
        return None
    return d


def parse_datetime(text, pattern=_DATETIME):
    if not isinstance(text, str) or not pattern.fullmatch(text):
        return None
    m = _DATETIME.fullmatch(text)
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    fraction = (m.group(7) or ".")[1:]
    micros = int((fraction + "000000")[:6]) if fraction else 0
    zone = m.group(8) or "Z"
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        local -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return local


def to_millis(ts):
    return None if ts is None else ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def lenient_transaction(value):
    obj = as_object(parse(value))
    if obj is None:
        return None
    return (
        lenient_string(obj, "id"), lenient_string(obj, "status"),
        to_millis(parse_datetime(obj.get("createdAt"))), to_millis(parse_datetime(obj.get("settledAt"))),
        lenient_string(obj, "customerId"), lenient_string(obj, "currency"),
        lenient_decimal(obj, "amount", 10),
    )


def lenient_payment(value):
    obj = as_object(parse(value))
    if obj is None:
        return None
    return (
        lenient_string(obj, "paymentId"), lenient_decimal(obj, "amount", 18),
        lenient_string(obj, "customerId"), lenient_string(obj, "status"),
        to_millis(parse_datetime(obj.get("settledAt"))),
    )


def transaction_reject(value):
    parsed = parse(value)
    obj = as_object(parsed)
    if obj is None:
        return "not_object"
    decoded = dict(zip(["id", "status", "createdAt", "settledAt", "customerId", "currency", "amount"],
                       lenient_transaction(value)))
    for key in TRANSACTION_KEYS:
        if obj.get(key) is not None and decoded[key] is None:
            return "bad_field"
    return None


def payment_violation(value, for_volume_job=True):
    parsed = parse(value)
    if not isinstance(parsed, _Pairs):
        return True
    keys = [k for k, _ in parsed]
    if len(keys) != len(set(keys)) or set(keys) - set(PAYMENT_KEYS):
        return True
    obj = dict(parsed)
    for key in ("paymentId", "customerId", "status"):
        if obj.get(key) is not None and not isinstance(obj[key], str):
            return True
    amount = obj.get("amount")
    if amount is not None:
        if _is_number(amount):
            try:
                exact = amount == amount.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                exact = False
            if not exact or abs(amount) >= Decimal(10) ** 16:
                return True
        elif not (isinstance(amount, str) and _STRICT_AMOUNT.fullmatch(amount)):
            return True
    settled_at = obj.get("settledAt")
    if settled_at is not None and parse_datetime(settled_at, _STRICT_DATETIME) is None:
        return True
    if for_volume_job and obj.get("status") == "Settled":
        if obj.get("customerId") is None or amount is None or settled_at is None:
            return True
    return False
