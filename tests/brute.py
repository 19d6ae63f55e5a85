"""Plain-Python, row-by-row statement of what the jobs compute.

Used by the tests as an independent check on small tables: every rule is
written here the slow, obvious way (nested loops over all rows, Python's
``json`` module), with no Spark involved.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FORMATS = ["test", "odi", "t20"]


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def current_files(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        b = best.get(r["path"])
        if b is None or r["modified_at"] > b["modified_at"]:
            best[r["path"]] = r
    return best


def match_id(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    stripped = name.lstrip(".")
    if "." not in stripped:
        return name
    return name[: name.rindex(".")]


class Reject(Exception):
    pass


def _text(v):
    if v is not None and not isinstance(v, str):
        raise Reject("text")
    return v


def _text_or_number(v):
    return json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else _text(v)


def _int(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int):
        raise Reject("int")
    return v


def _obj(v):
    if v is None:
        return None
    if not isinstance(v, dict):
        raise Reject("object")
    return v


def _list(v):
    if v is None:
        return None
    if not isinstance(v, list):
        raise Reject("list")
    return v


def _texts(v):
    v = _list(v)
    return None if v is None else [_text(x) for x in v]


def typed_document(doc) -> dict:
    """The document reduced to the known fields with their types checked."""
    doc = _obj(doc)
    if doc is None:
        raise Reject("null")
    info = _obj(doc.get("info")) or {}
    out_info = {
        "match_type": _text(info.get("match_type")),
        "season": _text_or_number(info.get("season")),
        "venue": _text(info.get("venue")),
        "city": _text(info.get("city")),
        "dates": _texts(info.get("dates")),
        "teams": _texts(info.get("teams")),
        "balls_per_over": _int(info.get("balls_per_over")),
        "match_type_number": _int(info.get("match_type_number")),
        "overs": _int(info.get("overs")),
        "gender": _text(info.get("gender")),
        "player_of_match": _texts(info.get("player_of_match")),
        "team_type": _text(info.get("team_type")),
    }
    toss = _obj(info.get("toss")) or {}
    out_info["toss_winner"] = _text(toss.get("winner"))
    out_info["toss_decision"] = _text(toss.get("decision"))
    outcome = _obj(info.get("outcome")) or {}
    out_info["outcome_result"] = _text(outcome.get("result"))
    out_info["outcome_winner"] = _text(outcome.get("winner"))
    by = _obj(outcome.get("by")) or {}
    by = {k: _int(v) for k, v in by.items()}
    first = next(iter(by.items()), (None, None))
    out_info["outcome_type"], out_info["outcome_by"] = first
    event = _obj(info.get("event")) or {}
    out_info["event_name"] = _text(event.get("name"))
    out_info["event_match_number"] = _text_or_number(event.get("match_number"))
    officials = _obj(info.get("officials"))
    out_info["officials"] = None if officials is None else {k: _texts(v) for k, v in officials.items()}
    innings = []
    for inn in _list(doc.get("innings")) or []:
        inn = _obj(inn)
        if inn is None:
            innings.append({"team": None, "overs": []})
            continue
        overs = []
        for ov in _list(inn.get("overs")) or []:
            ov = _obj(ov) or {}
            balls = []
            for d in _list(ov.get("deliveries")) or []:
                d = _obj(d) or {}
                runs = _obj(d.get("runs")) or {}
                wickets = []
                for w in _list(d.get("wickets")) or []:
                    w = _obj(w)
                    if w is None:
                        wickets.append(None)
                        continue
                    fielders = _list(w.get("fielders"))
                    names = None
                    if fielders is not None:
                        names = [None if _obj(f) is None else _text(f.get("name")) for f in fielders]
                    wickets.append({"kind": _text(w.get("kind")), "player_out": _text(w.get("player_out")), "fielders": names})
                balls.append(
                    {
                        "batter": _text(d.get("batter")),
                        "bowler": _text(d.get("bowler")),
                        "non_striker": _text(d.get("non_striker")),
                        "runs_batter": _int(runs.get("batter")),
                        "runs_extras": _int(runs.get("extras")),
                        "runs_total": _int(runs.get("total")),
                        "wickets": wickets,
                    }
                )
            overs.append({"over": _int(ov.get("over")), "balls": balls})
        innings.append({"team": _text(inn.get("team")), "overs": overs})
    return {"info": out_info, "innings": innings}


def parse(content: bytes):
    """(document, None) for an accepted file, (None, reason) otherwise."""
    if content.startswith(b"\xef\xbb\xbf"):
        return None, "bom"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8"
    try:
        doc = json.loads(text, parse_constant=lambda c: float(c))
    except ValueError:
        return None, "json"
    if not isinstance(doc, dict):
        return None, "not object"
    try:
        return typed_document(doc), None
    except Reject as r:
        return None, f"type {r}"


def documents(root: str):
    cur = current_files(load(root, "match_files"))
    accepted, rejected = {}, {}
    for path, r in cur.items():
        if not path.endswith(".json"):
            continue
        doc, reason = parse(r["content"])
        if reason is None:
            accepted[path] = doc
        else:
            rejected[path] = reason
    return accepted, rejected


def route(match_type: str):
    for f in FORMATS:
        if f in match_type:
            return f
    return None


def flat_matches(accepted: dict) -> list[dict]:
    rows = []
    for path, doc in accepted.items():
        i = dict(doc["info"])
        i["match_type"] = (i["match_type"] or "").lower()
        i["dates"] = i["dates"] if i["dates"] is not None else []
        i["teams"] = i["teams"] if i["teams"] is not None else []
        i["path"] = path
        i["match_id"] = match_id(path)
        rows.append(i)
    return rows


def deliveries(accepted: dict) -> list[dict]:
    out = []
    for path, doc in accepted.items():
        for ii, inn in enumerate(doc["innings"], start=1):
            for ov in inn["overs"]:
                for di, b in enumerate(ov["balls"], start=1):
                    w = b["wickets"][-1] if b["wickets"] else None
                    fielders = None
                    if w is not None:
                        fielders = [n for n in (w["fielders"] or []) if n]
                    out.append(
                        {
                            "path": path,
                            "match_id": match_id(path),
                            "innings": ii,
                            "batting_team": inn["team"],
                            "over": ov["over"],
                            "delivery_in_over": di,
                            "batter": b["batter"],
                            "bowler": b["bowler"],
                            "non_striker": b["non_striker"],
                            "runs_batter": b["runs_batter"],
                            "runs_extras": b["runs_extras"],
                            "runs_total": b["runs_total"],
                            "wicket_kind": None if w is None else w["kind"],
                            "wicket_player_out": None if w is None else w["player_out"],
                            "wicket_fielders": fielders,
                        }
                    )
    return out


def blank(v) -> bool:
    return v is None or v == ""


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    value = int(float(t)) if "e" in t.lower() else int(t.split(".")[0].strip("+-") or 0) * (-1 if t[0] == "-" else 1)
    return value if -(2**63) <= value < 2**63 else None


def clean(accepted: dict) -> list[dict]:
    routed = []
    for m in flat_matches(accepted):
        f = route(m["match_type"])
        if f is not None:
            routed.append(dict(m, format=f))
    pool = sorted(routed, key=lambda m: (FORMATS.index(m["format"]), m["match_id"].encode(), m["path"].encode()))
    out = []
    for m in routed:
        r = dict(m)
        if blank(m["city"]) and m["venue"] is not None:
            for d in pool:
                if d["venue"] == m["venue"] and not blank(d["city"]):
                    r["city"] = d["city"]
                    break
        if m["outcome_type"] is not None and blank(m["outcome_result"]):
            r["outcome_result"] = "win"
        if blank(m["event_name"]):
            key = sorted(m["teams"], key=lambda s: s.encode())
            tier1 = tier2 = None
            for d in pool:
                if blank(d["event_name"]) or sorted(d["teams"], key=lambda s: s.encode()) != key:
                    continue
                if tier2 is None:
                    tier2 = d["event_name"]
                city = m["city"]
                ok = (d["city"] == city) if not blank(city) else (city == "" or d["city"] != "")
                if ok and tier1 is None:
                    tier1 = d["event_name"]
            r["event_name"] = tier1 or tier2 or m["event_name"]
        if r["season"] is None or r["event_name"] is None:
            continue
        r["number"] = number(m["event_match_number"])
        out.append(r)
    groups: dict = {}
    for r in out:
        groups.setdefault((r["format"], r["season"], r["event_name"]), []).append(r)
    for rows in groups.values():
        nums = [r["number"] for r in rows if r["number"] is not None]
        start = (max(nums) + 1) if nums else 1
        missing = sorted([r for r in rows if r["number"] is None], key=lambda r: (r["match_id"].encode(), r["path"].encode()))
        for i, r in enumerate(missing):
            r["number"] = start + i
    final = []
    for r in out:
        row = {k: (None if v == "" else v) for k, v in r.items()}
        row["event_match_number"] = r["number"]
        for k in ("dates", "teams", "officials", "player_of_match"):
            row[k] = r[k]
        del row["number"]
        final.append(row)
    return final


def round_half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def kde(values: list[float], bins: int, points: int = 200):
    n = len(values)
    if n < 2:
        return []
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    if s == 0:
        return []
    h = s * n ** (-0.2)
    lo, hi = min(values), max(values)
    w = (hi - lo) / bins
    out = []
    for j in range(points):
        p = lo + j * (hi - lo) / (points - 1)
        out.append((j, p, w / (h * math.sqrt(2 * math.pi)) * sum(math.exp(-(((p - x) / h) ** 2) / 2) for x in values)))
    return out


def histogram(values: list[Decimal], bins: int):
    if not values:
        return []
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - Decimal("0.5"), hi + Decimal("0.5")
    counts = [0] * bins
    for x in values:
        b = min(math.floor(bins * (x - lo) / (hi - lo)), bins - 1)
        counts[b] += 1
    w = (float(hi) - float(lo)) / bins
    return [(b, float(lo) + b * w, float(lo) + (b + 1) * w, counts[b]) for b in range(bins)]
