"""Plain-Python statements of the load rules, used as brute-force versions in tests."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

DATE_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def blank(v) -> bool:
    if v is None:
        return True
    if isinstance(v, str):
        return v.strip() == ""
    if isinstance(v, list):
        return len(v) == 0
    return False


def instant(p):
    if not isinstance(p, str) or not DATE_SHAPE.fullmatch(p) or p[:4] == "0000":
        return None
    try:
        return dt.datetime.strptime(p, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def pre_reason(r) -> str | None:
    missing = [f for f in ("id", "title", "authors", "published") if blank(r[f])]
    if missing:
        return "missing_fields:" + ",".join(missing)
    if instant(r["published"]) is None:
        return "invalid_published_date"
    return None


def check(batch: list[dict]) -> list:
    seen, out = set(), []
    for r in batch:
        pre = pre_reason(r)
        if pre:
            out.append(pre)
        elif r["id"] in seen:
            out.append("duplicate_in_batch")
        else:
            seen.add(r["id"])
            out.append(None)
    return out


def matches(r, phrase: str) -> bool:
    p = phrase.lower()
    texts = [r["title"], r["summary"]] + list(r["authors"] or []) + list(r["categories"] or [])
    return any(t is not None and p in t.lower() for t in texts)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def replay(folder: str, only: set | None = None, cursors: dict | None = None) -> dict:
    """All runs in order (or ``only`` some); ``cursors`` are where phrases start, and are moved."""
    entries = rows(folder, "paper_entries")
    for e in entries:
        e["submitted_ts"] = naive(e["submitted_ts"])
    runs = sorted(rows(folder, "ingest_runs"), key=lambda r: (naive(r["logical_date"]), r["run_id"]))
    cursors = {} if cursors is None else cursors
    out = {}
    for run in runs:
        if only is not None and run["run_id"] not in only:
            continue
        phrase = run["phrase"].strip().lower()
        before = cursors.get(phrase, dt.datetime(2024, 1, 1))
        start = instant(run["start_override"]) if run["start_override"] else before
        end = naive(run["logical_date"])
        lo, hi = minute(start), minute(end) + dt.timedelta(minutes=1)
        batch = sorted(
            (e for e in entries if lo <= e["submitted_ts"] < hi and matches(e, phrase)),
            key=lambda e: (e["submitted_ts"], e["seq"]),
        )
        if run["max_results"]:
            batch = batch[: run["max_results"]]
        reasons = check(batch)
        rejected = sum(x is not None for x in reasons)
        limit = run["max_rejection_rate"] if run["max_rejection_rate"] is not None else 0.2
        passed = not batch or not (rejected / len(batch) > limit)
        after = before
        if passed:
            marks = [instant(e["published"]) for e, x in zip(batch, reasons) if x is None]
            if marks:
                after = max(before, max(marks))
        cursors[phrase] = after
        out[run["run_id"]] = {
            "phrase": phrase, "window_start": start, "window_end": end, "selected": len(batch),
            "clean_count": len(batch) - rejected, "rejected_count": rejected, "gate_passed": passed,
            "cursor_after": after.strftime("%Y-%m-%dT%H:%M:%SZ"), "before": before,
            "rows": [(e["seq"], x) for e, x in zip(batch, reasons)],
        }
    return out
