"""Brute-force single-machine versions of some jobs, used only by the tests
as an independent answer on small inputs."""

from __future__ import annotations

import csv
import re

from imobi import schema as S

HEADERS = [(h, n, t) for h, n, t in S.EXPORT_HEADERS]


def count_fields(line: str) -> int:
    n, quotes = 1, 0
    for ch in line:
        if ch == '"':
            quotes += 1
        elif ch == "," and quotes % 2 == 0:
            n += 1
    return n


def convert(v: str, t: str):
    if v == "":
        return None
    if t == "string":
        return v
    if t in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        x = int(v)
        lim = 2**31 if t == "int" else 2**63
        return x if -lim <= x < lim else None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return None
    return float(v)


def load_export(lines):
    """lines: iterable of (file_name, line_no, line). Returns (rows, rejects)."""
    files = {}
    for fn, no, line in lines:
        files.setdefault(fn, {})[no] = line
    rows, rejects = [], []
    for fn, content in files.items():
        if 1 not in content:
            continue
        head = content[1][1:] if content[1].startswith("﻿") else content[1]
        header = next(csv.reader([head]))
        missing = [h for h, _, _ in HEADERS if h not in header]
        if missing:
            rejects.append((fn, 1, "missing_columns", "|".join(missing)))
            continue
        for no in sorted(content):
            line = content[no]
            if no == 1 or line == "":
                continue
            n = count_fields(line)
            if n != len(header):
                rejects.append((fn, no, "field_count", str(n)))
                continue
            fields = next(csv.reader([line]))
            rows.append((fn, no) + tuple(convert(fields[header.index(h)], t) for h, _, t in HEADERS))
    return rows, rejects


def kind_of(v: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", v):
        x = int(v)
        if -2**31 <= x < 2**31:
            return 1
        if -2**63 <= x < 2**63:
            return 2
        return 3
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return 3
    return 4


def schema_report(lines):
    files = {}
    for fn, no, line in lines:
        files.setdefault(fn, {})[no] = line
    out = []
    names = {1: "int", 2: "bigint", 3: "double", 4: "string"}
    for fn, content in files.items():
        if 1 not in content:
            continue
        head = content[1][1:] if content[1].startswith("﻿") else content[1]
        header = next(csv.reader([head]))
        kinds = [0] * len(header)
        for no, line in content.items():
            if no == 1 or line == "" or count_fields(line) != len(header):
                continue
            for i, v in enumerate(next(csv.reader([line]))):
                if v != "":
                    kinds[i] = max(kinds[i], kind_of(v))
        for i, h in enumerate(header):
            out.append((fn, i + 1, h, names.get(kinds[i], "string")))
    return out


def fold_state(events):
    """events: list of dicts. Returns {listing_id: state tuple} like the
    current-state reduction."""
    by_id = {}
    for e in {e["event_id"]: e for e in events}.values():
        by_id.setdefault(e["listing_id"], []).append(e)
    out = {}
    for lid, evs in by_id.items():
        evs.sort(key=lambda e: (e["event_time"], e["event_id"]))
        latest = evs[-1]
        priced = [e for e in evs if e["kind"] in ("listed", "price_changed") and e["price"] is not None]
        listed = [e for e in evs if e["kind"] == "listed"]
        attrs = tuple(listed[-1][a] for a in S.EVENT_ATTRIBUTES) if listed else (None,) * 7
        out[lid] = ("delisted" if latest["kind"] == "delisted" else "active",
                    priced[-1]["price"] if priced else None) + attrs + (latest["event_time"],)
    return out


def spells(events):
    by_id = {}
    for e in {e["event_id"]: e for e in events}.values():
        by_id.setdefault(e["listing_id"], []).append(e)
    out = []
    for lid, evs in by_id.items():
        evs.sort(key=lambda e: (e["event_time"], e["event_id"]))
        start = None
        for e in evs:
            if e["kind"] == "listed" and start is None:
                start = e
            elif e["kind"] == "delisted":
                if start is not None:
                    days = (e["event_time"] - start["event_time"]).total_seconds() / 86400
                    out.append((lid, start["event_time"], e["event_time"], days, start["city"]))
                start = None
    return out


def gaps(events):
    """Times off the market by a sequential replay: from the first delisting
    after the listing was last listed to the next listed event."""
    by_id = {}
    for e in {e["event_id"]: e for e in events}.values():
        by_id.setdefault(e["listing_id"], []).append(e)
    out = []
    for lid, evs in by_id.items():
        evs.sort(key=lambda e: (e["event_time"], e["event_id"]))
        start = None
        for e in evs:
            if e["kind"] == "delisted" and start is None:
                start = e
            elif e["kind"] == "listed":
                if start is not None:
                    days = (e["event_time"] - start["event_time"]).total_seconds() / 86400
                    out.append((lid, start["event_time"], e["event_time"], days, e["city"]))
                start = None
    return out
