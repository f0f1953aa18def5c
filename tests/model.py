"""A slow, obviously-correct pure-Python model of the loading rules.

It replays the daily loads one after another over small tables with plain
Python (``json.loads``, loops and dicts), so the Spark plans can be checked
against an independent implementation.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq

TIME_KEYS = ["timestamp", "event_timestamp", "ts", "time"]
USER_KEYS = ["user_id", "userId", "uid"]
DOC_KEYS = ["document_id", "documentId", "doc_id"]
SESSION_KEYS = ["session_id", "sessionId"]

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$")
SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def parse_file(body: bytes):
    """(status, list of (position, event dict))."""
    text = body.decode("utf-8", errors="replace").strip(SPACE)
    if not text:
        return "empty", []
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json", []
    if isinstance(value, dict):
        return "ok", [(0, value)]
    if isinstance(value, list):
        return "ok", [(i, v) for i, v in enumerate(value) if isinstance(v, dict)]
    return "not_object", []


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def clean(v):
    s = text_of(v)
    if s is None:
        return None
    s = s.strip(SPACE)
    return s or None


def first_truthy(ev, keys, fallback):
    for k in keys:
        if ev.get(k):
            return ev[k]
    return ev.get(keys[-1]) if fallback else None


def normalize(ev):
    event_id = clean(ev.get("event_id"))
    event_type = clean(ev.get("event_type"))
    reason = "missing_event_id" if event_id is None else ("missing_event_type" if event_type is None else None)
    ts = first_truthy(ev, TIME_KEYS, False)
    return {
        "event_id": event_id,
        "event_type": event_type.lower() if event_type else None,
        "event_ts": text_of(ts) if ts is not None else None,
        "user_id": clean(first_truthy(ev, USER_KEYS, True)),
        "document_id": clean(first_truthy(ev, DOC_KEYS, True)),
        "session_id": clean(first_truthy(ev, SESSION_KEYS, True)),
        "raw_json": json.dumps(ev, ensure_ascii=False),
        "reject_reason": reason,
    }


def parse_ts(text):
    if text is None:
        return None
    m = ISO.match(text.strip(SPACE))
    if not m:
        return None
    d, hh, mm, ss, frac, zone = m.groups()
    try:
        base = datetime.fromisoformat(d)
        micros = int((frac or "0")[:6].ljust(6, "0"))
        t = base.replace(hour=int(hh or 0), minute=int(mm or 0), second=int(ss or 0), microsecond=micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59:
            return None
        t = t - sign * timedelta(hours=oh, minutes=om)
    return t


def payload(raw_json):
    ev = json.loads(raw_json)

    def get(path):
        cur = ev
        for part in path:
            if not isinstance(cur, dict) or part not in cur:
                return None
            cur = cur[part]
        return cur

    def first(paths):
        for p in paths:
            v = get(p)
            if v is not None:
                return v
        return None

    def as_str(v):
        return None if v is None else (v if isinstance(v, str) else text_of(v))

    delta = first([("edit", "chars_delta"), ("edit_chars_delta",)])
    if isinstance(delta, bool) or delta is None:
        delta_v = None
    elif isinstance(delta, int):
        delta_v = delta if -2**63 <= delta < 2**63 else None
    elif isinstance(delta, str) and re.fullmatch(r"[+-]?[0-9]+", delta):
        delta_v = int(delta) if -2**63 <= int(delta) < 2**63 else None
    else:
        delta_v = None
    return {
        "title": as_str(first([("document", "title"), ("title",)])),
        "owner_user_id": as_str(first([("document", "owner_user_id"), ("owner_user_id",), ("ownerUserId",)])),
        "comment_text": as_str(first([("comment", "text"), ("comment_text",)])),
        "shared_with_user_id": as_str(first([("shared_with_user_id",), ("sharedWithUserId",)])),
        "edit_chars_delta": delta_v,
    }


def path_key(p):
    return p.split("/")


class Model:
    """Sequential daily loads over one source folder."""

    def __init__(self, folder, hour=6):
        self.files = read(folder, "event_files")
        self.checkpoint = read(folder, "ingested_files")
        self.bronze = read(folder, "bronze_history")
        last_record = max(r["recorded_ts"] for r in self.checkpoint)
        last_landed = max(r["landed_ts"] for r in self.files)

        def nxt(ts):
            c = ts.replace(hour=hour, minute=0, second=0, microsecond=0)
            return c if c > ts else c + timedelta(days=1)

        first, last = nxt(last_record), nxt(last_landed)
        self.cutoffs = []
        c = first
        while c <= last:
            self.cutoffs.append(c)
            c += timedelta(days=1)
        self.run()

    def run(self):
        raw = {r["event_id"]: dict(r, run_index=0) for r in self.bronze}
        recorded = {r["file_path"] for r in self.checkpoint}
        self.file_metrics = {}
        self.file_run = {}
        self.doc_freeze = {}
        self.users_before = {}
        self.late_merges = []
        users_prev = self._users(raw)
        for idx, cut in enumerate(self.cutoffs, start=1):
            todo = sorted((f for f in self.files if f["file_path"].endswith(".json") and f["landed_ts"] < cut
                           and f["file_path"] not in recorded), key=lambda f: path_key(f["file_path"]))
            for f in todo:
                status, evs = parse_file(f["body"])
                m = {"run_ts": cut, "events_read": len(evs), "accepted": 0, "inserted": 0,
                     "skipped_missing_id": 0, "skipped_missing_type": 0, "status": status}
                for pos, ev in evs:
                    n = normalize(ev)
                    if n["reject_reason"] == "missing_event_id":
                        m["skipped_missing_id"] += 1
                        continue
                    if n["reject_reason"] == "missing_event_type":
                        m["skipped_missing_type"] += 1
                        continue
                    m["accepted"] += 1
                    if n["event_id"] not in raw:
                        raw[n["event_id"]] = dict(n, source_file=f["file_path"], run_index=idx, position=pos)
                        m["inserted"] += 1
                self.file_metrics[f["file_path"]] = m
                self.file_run[f["file_path"]] = cut
                recorded.add(f["file_path"])
            self._freeze_docs(raw, idx)
            users_now = self._users(raw)
            for u, (first_ts, _) in users_now.items():
                old = users_prev.get(u, (None, None))[0]
                if old is not None and first_ts is not None and first_ts < old:
                    self.late_merges.append((cut, u, old, first_ts))
            users_prev = users_now
        self.raw = raw
        self.recorded = recorded

    def _users(self, raw):
        out = {}
        for r in raw.values():
            if r["user_id"] is None:
                continue
            t = parse_ts(r["event_ts"])
            lo, hi = out.get(r["user_id"], (None, None))
            if t is not None:
                lo = t if lo is None or t < lo else lo
                hi = t if hi is None or t > hi else hi
            out[r["user_id"]] = (lo, hi)
        return out

    def _freeze_docs(self, raw, idx):
        by_doc = {}
        for r in raw.values():
            if r["document_id"] is not None and r["document_id"] not in self.doc_freeze:
                by_doc.setdefault(r["document_id"], []).append(r)
        for d, rows in by_doc.items():
            def order(r):
                t = parse_ts(r["event_ts"])
                return (t is None, t or datetime.min, r["event_id"])
            ordered = sorted(rows, key=order)
            pl = [payload(r["raw_json"]) for r in ordered]
            times = [parse_ts(r["event_ts"]) for r in rows]
            times = [t for t in times if t is not None]
            self.doc_freeze[d] = {
                "title": next((p["title"] for p in pl if p["title"] is not None), None),
                "owner_user_id": next((p["owner_user_id"] for p in pl if p["owner_user_id"] is not None), None),
                "created_ts": min(times) if times else None,
            }

    def users(self):
        return {u: v for u, v in self._users(self.raw).items()}

    def documents(self):
        out = {}
        for d, frozen in self.doc_freeze.items():
            times = [parse_ts(r["event_ts"]) for r in self.raw.values() if r["document_id"] == d]
            times = [t for t in times if t is not None]
            out[d] = dict(frozen, last_seen_ts=max(times) if times else None)
        return out

    def events(self):
        """Fact rows keyed by event id (without event_pk)."""
        out = {}
        for r in self.raw.values():
            t = parse_ts(r["event_ts"])
            p = payload(r["raw_json"])
            out[r["event_id"]] = {
                "event_type": r["event_type"], "event_ts": t, "event_ts_raw": r["event_ts"],
                "user_id": r["user_id"], "document_id": r["document_id"], "session_id": r["session_id"],
                "day_of_week": t.strftime("%A") if t else None, "comment_text": p["comment_text"],
                "shared_with_user_id": p["shared_with_user_id"], "edit_chars_delta": p["edit_chars_delta"],
            }
        return out


def isclose(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
