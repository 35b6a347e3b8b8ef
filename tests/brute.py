"""Straightforward single-process versions of the jobs, used as test oracles.

They walk the records one by one in log order, the way the jobs are
specified, with no attempt at speed.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

WORD_CHAR = re.compile("[a-z0-9_]")
WORD_CUT = re.compile("[^a-z0-9_]+")
TIME_FORM = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def tokens(text):
    s = text.lower()
    if s == "":
        return [""]
    if not WORD_CHAR.search(s):
        return []
    parts = WORD_CUT.split(s)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def word_counts(records):
    c = collections.Counter()
    for r in records:
        if r["value"] is not None:
            c.update(tokens(decode(r["value"])))
    return dict(c)


def parse_choice(value):
    """('valid', user, colour) | ('bad', reason) | ('drop',)"""
    if value is None:
        return ("bad", "null_value")
    v = decode(value)
    if "," not in v:
        return ("drop",)
    f = v.split(",")
    while f and f[-1] == "":
        f.pop()
    if len(f) < 2:
        return ("bad", "missing_field")
    return ("valid", f[0].lower(), f[1].lower())


def colour_job(records):
    """(counts, users, changelog rows, delta rows) in offset order."""
    cur, colours, counts = {}, set(), collections.Counter()
    changelog, deltas = [], []
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        p = parse_choice(r["value"])
        if p[0] != "valid":
            continue
        _, u, c = p
        colours.add(c)
        if u in cur:
            old = cur[u]
            counts[old] -= 1
            changelog.append((r["offset"], 0, old, counts[old]))
            deltas.append((r["offset"], 0, old, -1))
        cur[u] = c
        counts[c] += 1
        changelog.append((r["offset"], 1, c, counts[c]))
        deltas.append((r["offset"], 1, c, 1))
    return {c: counts[c] for c in colours}, cur, changelog, deltas


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated name")
    return dict(pairs)


def _amount(a):
    if a is None:
        return 0
    if isinstance(a, bool):
        return int(a)
    if isinstance(a, int):
        return a
    if isinstance(a, float):
        return int(a)
    if isinstance(a, str):
        try:
            return int(a.strip())
        except ValueError:
            try:
                return int(float(a.strip()))
            except ValueError:
                return 0
    return 0


def _millis(t):
    base = dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    frac = t[20:-1] if len(t) > 20 else ""
    ms = int((frac + "000")[:3]) if frac else 0
    return int(base.timestamp()) * 1000 + ms


def parse_txn(value):
    """(reason, amount, time_ms, name); reason None for a usable record."""
    try:
        obj = json.loads(value.decode("utf-8"), object_pairs_hook=_no_dupes)
    except (ValueError, UnicodeDecodeError):
        return ("not_json", None, None, None)
    if not isinstance(obj, dict):
        return ("not_json", None, None, None)
    if "amount" not in obj:
        return ("no_amount", None, None, obj.get("name"))
    t = obj.get("time")
    if not isinstance(t, str) or not TIME_FORM.match(t):
        return ("bad_time", None, None, obj.get("name"))
    try:
        ms = _millis(t)
    except ValueError:
        return ("bad_time", None, None, obj.get("name"))
    return (None, _amount(obj["amount"]), ms, obj.get("name"))


def bank_job(records):
    """(balances, changelog rows, rejects) with records in (partition, offset) order."""
    bal, changelog, rejects = {}, [], []
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None or r["value"] is None:
            continue
        reason, amount, ms, _ = parse_txn(r["value"])
        if reason:
            rejects.append((r["partition"], r["offset"], reason))
            continue
        acct = decode(r["key"])
        n, b, t = bal.get(acct, (0, 0, 0))
        bal[acct] = (n + 1, b + amount, max(t, ms))
        changelog.append((r["partition"], r["offset"], acct) + bal[acct])
    return bal, changelog, rejects
