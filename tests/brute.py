"""Plain-Python statements of the transform, row by row, to check the Spark jobs.

These follow the written rules directly (json module, dicts and loops) and share
no code with the library.
"""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal


class _Dup(Exception):
    pass


def _reject(name):
    raise ValueError(name)


def status(value: bytes | None) -> str:
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    dup = []

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(items)

    try:
        obj = json.loads(text, object_pairs_hook=pairs, parse_constant=_reject)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if dup:
        return "duplicate_key"
    if "data" not in obj:
        return "no_data"
    if not isinstance(obj["data"], list):
        return "data_not_array"
    if any(not isinstance(x, dict) for x in obj["data"]):
        return "bad_item"
    return "ok"


def code_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def split_java(members: str | None) -> list[str]:
    if members is None:
        return []
    parts = members.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and members != "":
        return []
    return parts


def area_index(rows: list[tuple[str, str | None]]) -> dict[str, str]:
    """(area_code, members) rows of one version to code -> smallest area."""
    best: dict[str, str] = {}
    for area, members in rows:
        for tok in split_java(members):
            if tok not in best or area < best[tok]:
                best[tok] = area
    return best


def flatten(obj: dict) -> list[dict]:
    code = code_text(obj.get("countryCode"))
    out = []
    for item in obj["data"]:
        rec = {k: v for k, v in obj.items() if k not in item and k not in ("data", "countryCode")}
        rec.update({k: v for k, v in item.items() if k not in ("data", "countryCode")})
        rec["countryCode"] = code
        out.append(rec)
    return out


def messages(values: list[bytes | None], index: dict[str, str]) -> list[dict]:
    out = []
    for v in values:
        if status(v) != "ok":
            continue
        obj = json.loads(v.decode("utf-8"))
        for rec in flatten(obj):
            code = rec.pop("countryCode")
            area = index.get(code) if code is not None else None
            rec["countryCode"] = area
            out.append({k: x for k, x in rec.items() if x is not None})
    return out


def _numbers_by_value(obj):
    # Number spelling is free (1.0 and 1 are the same number), so numbers are
    # compared through their normalized decimal value.
    if isinstance(obj, bool) or obj is None or isinstance(obj, str):
        return obj
    if isinstance(obj, (int, float, Decimal)):
        return "#" + str(Decimal(str(obj)).normalize())
    if isinstance(obj, list):
        return [_numbers_by_value(x) for x in obj]
    return {k: _numbers_by_value(v) for k, v in obj.items()}


def canon(obj) -> str:
    return json.dumps(_numbers_by_value(obj), sort_keys=True, ensure_ascii=False)


def multiset(objs) -> Counter:
    return Counter(canon(o) for o in objs)
