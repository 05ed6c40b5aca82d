"""A plain-Python statement of the manifest load rules (brute force)."""

import csv
import datetime as dt
import hashlib
import io

HIGH = dt.date(9999, 12, 31)


def digest(values):
    return hashlib.sha256("".join(("null" if v is None else v) + "_" for v in values).encode()).hexdigest()


def clean(rows, key_idx):
    """rows: list of tuples -> (clean {key: row}, ambiguous keys)"""
    by_key = {}
    for r in set(rows):
        by_key.setdefault(tuple(r[i] for i in key_idx), set()).add(r)
    return ({k: next(iter(v)) for k, v in by_key.items() if len(v) == 1},
            {k for k, v in by_key.items() if len(v) > 1})


def type1(state, rows, key_idx, protected=()):
    good, amb = clean(rows, key_idx)
    new = dict(good)
    for k in amb | set(protected):
        if k in state and k not in good:
            new[k] = state[k]
    return new


def type2(versions, rows, key_idx, d):
    """versions: list of dicts {key, row, start, end, flag}"""
    good, _ = clean(rows, key_idx)
    out = [dict(v) for v in versions]
    open_by_key = {}
    for v in out:
        if v["end"] == HIGH:
            open_by_key.setdefault(v["key"], []).append(v)
    for k, r in good.items():
        cur = open_by_key.get(k, [])
        if len(cur) > 1:
            continue
        if cur and cur[0]["row"] == r:
            continue
        if cur:
            cur[0]["end"] = d - dt.timedelta(days=1)
            cur[0]["flag"] = 0
        out.append({"key": k, "row": r, "start": d, "end": HIGH, "flag": 1})
    return out


def parse_file(lines, delimiter):
    """lines: raw lines in order -> (header, records, malformed records)"""
    cleaned = []
    for i, line in enumerate(lines):
        if line.endswith("\r"):
            line = line[:-1]
        if i == 0 and line.startswith("﻿"):
            line = line[1:]
        cleaned.append(line)
    header = next(csv.reader([cleaned[0]], delimiter=delimiter, quotechar='"', doublequote=True))
    good, bad = [], []
    for line in cleaned[1:]:
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line), delimiter=delimiter, quotechar='"', doublequote=True))
        fields = tuple(f if f != "" else None for f in fields)
        (good if len(fields) == len(header) else bad).append(fields)
    return header, good, bad
