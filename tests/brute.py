"""Plain-Python restatements of the pipeline's rules, row by row, used to
check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ORDER_FIELDS = ["schema_version", "event_id", "order_id", "user_id", "product_id", "amount", "region", "event_time"]
PAYMENT_FIELDS = ["schema_version", "event_id", "payment_id", "order_id", "status", "amount", "event_time"]
ORDER_REQUIRED = ["event_id", "order_id", "user_id", "product_id", "amount", "region", "event_time"]
PAYMENT_REQUIRED = ["event_id", "payment_id", "order_id", "status", "amount", "event_time"]

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?")
SPECIAL_DOUBLES = {"NaN": math.nan, "+NaN": math.nan, "-NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf,
                   "-Infinity": -math.inf, "INF": math.inf, "+INF": math.inf, "-INF": -math.inf}


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"))


def parse(payload: bytes | None, fields: list[str]) -> dict:
    empty = {f: None for f in fields}
    if payload is None:
        return empty
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in fields:
        v = obj.get(f)
        if f == "schema_version":
            out[f] = v if type(v) is int and -(2**31) <= v < 2**31 else None
        elif f == "amount":
            if type(v) in (int, float):
                out[f] = float(v)
            elif isinstance(v, str) and v in SPECIAL_DOUBLES:
                out[f] = SPECIAL_DOUBLES[v]
            else:
                out[f] = None
        else:
            out[f] = _as_text(v)
    return out


def event_instant(text):
    """The UTC instant of accepted event_time text, else None."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            return None
        offset = sign * dt.timedelta(hours=hh, minutes=mm)
    return base - offset


def reason(rec: dict, required: list[str], payments: bool) -> str | None:
    if rec["schema_version"] != 1:
        return "unsupported schema version"
    for f in required:
        v = rec[f]
        if v is None or v == "" or (f == "amount" and v == 0):
            return f"missing {f}"
    if rec["amount"] < 0:
        return "amount must be positive"
    if event_instant(rec["event_time"]) is None:
        return "invalid event_time"
    if payments and rec["status"] not in ("succeeded", "failed"):
        return "invalid payment status"
    return None


def checked_rows(rows: list[dict], payments: bool) -> list[dict]:
    fields = PAYMENT_FIELDS if payments else ORDER_FIELDS
    required = PAYMENT_REQUIRED if payments else ORDER_REQUIRED
    out = []
    for r in rows:
        rec = parse(r["value"], fields)
        rec.update(partition=r["partition"], offset=r["offset"], broker_ts=r["timestamp"], topic=r["topic"],
                   raw=None if r["value"] is None else r["value"].decode("utf-8", errors="replace"))
        rec["error_reason"] = reason(rec, required, payments)
        out.append(rec)
    return out


def first_delivered(valid: list[dict]) -> dict:
    best = {}
    for r in valid:
        key = (r["broker_ts"], r["partition"], r["offset"])
        cur = best.get(r["event_id"])
        if cur is None or key < (cur["broker_ts"], cur["partition"], cur["offset"]):
            best[r["event_id"]] = r
    return best


def floor_to(instant: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=(micros // step) * step)


def same_double(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
