"""A small pure-Python model of the load and curated rules, used as a brute-force check."""

import hashlib
import json
from collections import Counter, defaultdict

TOKENS = {"", "null", "\\n"}


def text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v)
    if isinstance(v, bool):
        s = "true" if v else "false"
    else:
        s = str(v)
    return None if s in TOKENS else s


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or p >= len(d):
                return None
            d = d[p]
        else:
            if not isinstance(d, dict) or p not in d:
                return None
            d = d[p]
    return d


def records(stage_rows, prefix="odi/json/"):
    """Loaded records: (path, number, key, ts, doc) and rejects: (path, number, reason)."""
    loaded, rejects = [], []
    for path, ts, _length, content in stage_rows:
        if not path.startswith(prefix):
            continue
        key = hashlib.md5(content).hexdigest()
        try:
            value = json.loads(content.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            rejects.append((path, None, "not json"))
            continue
        items = value if isinstance(value, list) else [value]
        for i, doc in enumerate(items, start=1):
            if not isinstance(doc, dict):
                rejects.append((path, i, "not an object"))
            elif not isinstance(doc.get("meta"), dict):
                rejects.append((path, i, "missing meta"))
            elif not isinstance(doc.get("info"), dict):
                rejects.append((path, i, "missing info"))
            elif not isinstance(doc.get("innings"), list):
                rejects.append((path, i, "missing innings"))
            else:
                loaded.append((path, i, key, ts, doc))
    return loaded, rejects


def players(loaded):
    out = Counter()
    for path, i, _k, _ts, doc in loaded:
        squads = get(doc, "info", "players")
        if not isinstance(squads, dict):
            continue
        for country, names in squads.items():
            if isinstance(names, list):
                for n in names:
                    out[(get(doc, "info", "match_type_number"), country, text(n), path, i)] += 1
    return out


def deliveries(loaded):
    """Curated rows with positions, as a Counter of tuples."""
    out = Counter()
    for path, i, _k, _ts, doc in loaded:
        mtn = get(doc, "info", "match_type_number")
        for inn_no, inn in enumerate(doc["innings"], start=1):
            overs = get(inn, "overs") if isinstance(get(inn, "overs"), list) else []
            for o in overs:
                dels = get(o, "deliveries") if isinstance(get(o, "deliveries"), list) else []
                for ball_no, d in enumerate(dels, start=1):
                    extras = get(d, "extras") if isinstance(get(d, "extras"), dict) else {}
                    wickets = get(d, "wickets") if isinstance(get(d, "wickets"), list) else []
                    entries = sorted(extras.items()) or [(None, None)]
                    for ep, (et, er) in enumerate(entries):
                        for wp, w in enumerate(wickets or [None]):
                            out[(path, i, inn_no, get(o, "over") + 1, ball_no, ep, wp, mtn, text(get(inn, "team")),
                                 text(get(d, "bowler")), text(get(d, "batter")), text(get(d, "non_striker")),
                                 text(get(d, "runs", "batter")), text(get(d, "runs", "extras")),
                                 text(get(d, "runs", "total")), et, er, text(get(w, "player_out")),
                                 text(get(w, "kind")))] += 1
    return out


def canonical(loaded):
    best = {}
    docs = defaultdict(list)
    for path, i, key, ts, doc in loaded:
        mtn = get(doc, "info", "match_type_number")
        if mtn is None:
            continue
        docs[mtn].append(key)
        cand = (ts, path, i, key)
        if mtn not in best or cand < best[mtn]:
            best[mtn] = cand
    return {m: (b[1], b[2], b[3], b[0], len(docs[m]), len(set(docs[m]))) for m, b in best.items()}


def team_match_scores(loaded):
    chosen = {(v[0], v[1]) for v in canonical(loaded).values()}
    out = defaultdict(lambda: [0, 0, 0])
    for path, i, _k, _ts, doc in loaded:
        if (path, i) not in chosen:
            continue
        mtn = get(doc, "info", "match_type_number")
        for inn in doc["innings"]:
            acc = out[(mtn, text(get(inn, "team")))]
            for o in get(inn, "overs") or []:
                for d in get(o, "deliveries") or []:
                    acc[0] += int(get(d, "runs", "total"))
                    acc[1] += len(get(d, "wickets") or [])
                    acc[2] += 1
    return {k: tuple(v) for k, v in out.items()}
