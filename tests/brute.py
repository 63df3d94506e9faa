"""Plain-Python statements of the record rules, used to check the Spark operators
row by row on small tables (json, hmac, hashlib and math only)."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import hmac
import json
import math
import re

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
NUMBER_TYPES = (int, float)


def _strict_json(text):
    def bad_constant(_):
        raise ValueError("non-standard constant")
    return json.loads(text, parse_constant=bad_constant)


def parse_object(value):
    if value is None:
        return None
    try:
        obj = _strict_json(value)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def string_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return None


def double_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool):
        return None
    if isinstance(v, NUMBER_TYPES):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
        return float(v.replace("Infinity", "inf"))
    return None


def timestamp_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        # Epoch seconds, read at nanosecond precision and cut to whole microseconds;
        # numbers outside years 1-9999 give no instant.
        if math.isnan(v) or math.isinf(v) or not (-62135596800 <= v <= 253402300799):
            return None
        exact = decimal.Decimal(repr(v) if isinstance(v, float) else v).quantize(
            decimal.Decimal("1e-9"), rounding=decimal.ROUND_HALF_UP)
        micros = math.floor(exact * 1_000_000)
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    if isinstance(v, str):
        m = ISO.match(v)
        if not m:
            return None
        frac = (m.group(7) or ".")[1:]
        micros = int((frac + "000000")[:6])
        zone = m.group(8)
        try:
            base = dt.datetime(*[int(m.group(i)) for i in range(1, 7)], micros)
        except ValueError:
            return None
        if zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return base
    return None


def decode(value, signed=True):
    obj = parse_object(value)
    if obj is None:
        out = (None, None, None, None)
        return out + ((None,) if signed else ())
    out = (string_field(obj, "device_id"), string_field(obj, "metric_name"),
           double_field(obj, "metric_value"), timestamp_field(obj, "src_timestamp"))
    return out + ((string_field(obj, "signature"),) if signed else ())


def java_double(v: float) -> str:
    """Double.toString for the values these tables hold (shortest repr digits)."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    a = abs(v)
    if 1e-3 <= a < 1e7:
        r = repr(v)
        if "e" in r or "E" in r:
            r = format(v, "f")
        return r if "." in r else r + ".0"
    digits_t = decimal.Decimal(repr(a)).normalize().as_tuple()
    digits = "".join(map(str, digits_t.digits))
    exponent = len(digits) - 1 + digits_t.exponent
    body = digits[0] + "." + (digits[1:] or "0")
    return ("-" if v < 0 else "") + body + "E" + str(exponent)


def ts_text(ts: dt.datetime) -> str:
    s = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return re.sub(r"0{1,5}$", "", s)


def instant_text(ts: dt.datetime) -> str:
    s = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        s += "." + (f"{ts.microsecond // 1000:03d}" if ts.microsecond % 1000 == 0 else f"{ts.microsecond:06d}")
    return s + "Z"


def signature(key: bytes, device_id, metric_name, value, ts) -> str:
    parts = sorted([device_id, metric_name, java_double(value), ts_text(ts)])
    return hmac.new(key, "".join(parts).encode("utf-8"), hashlib.sha256).hexdigest()


def status(fields, secrets: dict) -> str:
    if any(f is None for f in fields):
        return "incomplete"
    key = secrets.get(fields[0])
    if not key:
        return "unregistered"
    if fields[4] != signature(key, *fields[:4]):
        return "bad_signature"
    return "verified"


def bounds(device, coeffs_lower, coeffs_upper, ts):
    if device is None or ts is None:
        return None, None
    age = (ts.date() - device["install_date"].date()).days
    temp, usage = device["environment_temp"], device["usage_hours"]

    def calc(c, term):
        if c is None or term is None:
            return None
        v = c[0] + c[1] * temp + c[2] * term + c[3] * age
        return None if math.isnan(v) else v

    low = calc(coeffs_lower, math.log(usage + 1) if usage > -1 else None)
    up = calc(coeffs_upper, math.sqrt(usage) if usage >= 0 else None)
    return low, up


def alert_type(value, low, up):
    if value is None or math.isnan(value):
        return None
    if up is not None and value > up:
        return "BROKEN_UPPER_THRESHOLD"
    if low is not None and value < low:
        return "BROKEN_LOWER_THRESHOLD"
    return None


def markdown_escape(s: str) -> str:
    return re.sub(r"([_*\[\]()~`><#+\-=|{}.!])", r"\\\1", s)


def message(alert_type_, device_id, metric_name, value, ts, low, up) -> str:
    def txt(v):
        return "null" if v is None else java_double(v)
    return (f"*\U0001F6A8 ALERT \\({markdown_escape(alert_type_)}\\)*\n\n"
            f"*Device:* `{markdown_escape(device_id)}`\n*Metric:* `{markdown_escape(metric_name)}`\n"
            f"*Value:* `{txt(value)}`\n*Timestamp:* `{'null' if ts is None else instant_text(ts)}`\n"
            f"*Thresholds:*\n• Lower: `{txt(low)}`\n• Upper: `{txt(up)}`\n")
