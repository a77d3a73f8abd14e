"""Plain-Python restatements of message and CSV-line decoding, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
FIELDS = ("timestamp", "region", "power_plant", "consumer_type", "production", "consumption",
          "voltage", "frequency", "equipment_status")
MEASURES = ("production", "consumption", "voltage", "frequency")


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    text = text.replace(" ", "T")
    try:
        base, _, frac = text.partition(".")
        value = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int(frac.ljust(6, "0")) if frac else 0
    return value.replace(microsecond=micros)


def number_from_json(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def text_from_json(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode_message(value: bytes | None):
    """(reason, fields) for one payload, as the stream ingest classifies it."""
    if value is None:
        return "not_json", None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    region = obj.get("region")
    if region is None or region == "":
        return "missing_region", None
    ts = parse_ts(obj.get("timestamp"))
    if ts is None:
        return "bad_timestamp", None
    fields = {
        "timestamp": ts,
        "region": text_from_json(region),
        "power_plant": text_from_json(obj.get("power_plant")),
        "consumer_type": text_from_json(obj.get("consumer_type")),
        "equipment_status": text_from_json(obj.get("equipment_status")),
    }
    for m in MEASURES:
        fields[m] = number_from_json(obj.get(m))
    return None, fields


def parse_number(text):
    if text is None:
        return None
    try:
        v = float(text.strip(" "))
    except ValueError:
        return None
    return None if math.isnan(v) else v


def decode_line(row: dict):
    """(reason, fields) for one history CSV line."""
    region = row["region"]
    if region is None or region == "":
        return "missing_region", None
    ts = parse_ts(row["timestamp"])
    if ts is None:
        return "bad_timestamp", None
    fields = {"timestamp": ts, "region": region}
    for f in ("power_plant", "consumer_type", "equipment_status"):
        fields[f] = row[f] if row[f] != "" else None
    for m in MEASURES:
        fields[m] = parse_number(row[m])
    return None, fields


def truncate_ms(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=ts.microsecond - ts.microsecond % 1000)
