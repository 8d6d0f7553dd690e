"""Row-by-row Python versions of the response rules, used only to check the Spark jobs."""

import json
import math

import pandas as pd
import pyarrow.parquet as pq

ARRAYS = ["time", "temperature_2m", "wind_speed_10m", "shortwave_radiation"]


def responses(folder):
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def body_object(r):
    if r["status"] != 200 or r["body"] is None:
        return None
    try:
        d = json.loads(r["body"])
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def reason(r):
    if r["status"] is None:
        return "timeout"
    if r["status"] != 200:
        return "http_error"
    d = body_object(r)
    if d is None:
        return "malformed"
    if "hourly" in d and not isinstance(d["hourly"], dict):
        return "hourly_null"
    h = d.get("hourly", {})
    if any(k in h and h[k] is None for k in ARRAYS):
        return "array_null"
    if any(x is not None and not isinstance(x, str) for x in h.get("time") or []):
        return "bad_element"
    for k in ARRAYS[1:]:
        for x in h.get(k) or []:
            if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
                return "bad_element"
    if "timezone" in d and d["timezone"] is None:
        return "timezone_null"
    return None


def num(x):
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


def flatten(r):
    d = body_object(r)
    if d is None or reason(r) in ("hourly_null", "array_null"):
        return []
    h = d.get("hourly", {})
    arrs = [h.get(k, []) for k in ARRAYS]
    n = min(len(a) for a in arrs)
    return [(r["seq"], i, arrs[0][i], num(arrs[1][i]), num(arrs[2][i]), num(arrs[3][i])) for i in range(n)]


def decode(r):
    d = body_object(r)
    if d is None:
        return None
    tz = d["timezone"] if "timezone" in d else "UTC"
    has = "hourly" in d and d["hourly"] is not None
    lens = []
    for k in ARRAYS:
        if "hourly" not in d:
            lens.append(0)
        elif d["hourly"] is None:
            lens.append(None)
        elif k not in d["hourly"]:
            lens.append(0)
        elif d["hourly"][k] is None:
            lens.append(None)
        else:
            lens.append(len(d["hourly"][k]))
    n = None if any(x is None for x in lens) else min(lens)
    return (r["seq"], tz, has, *lens, n)


def sequential_load(folder):
    """The load rules applied one response at a time, in seq order.

    Returns (new sites {triple: (id, timezone, run)}, appended readings as
    tuples of READING_OUT, stops {run: seq}).
    """
    locs = pq.read_table(f"{folder}/locations.parquet").to_pylist()
    weather = pq.read_table(f"{folder}/weather_hourly.parquet").to_pylist()
    known = {}
    for r in sorted(locs, key=lambda r: r["id"]):
        known.setdefault((r["name"], r["latitude"], r["longitude"]), r["id"])
    by_id = {r["id"]: (r["name"], r["latitude"], r["longitude"]) for r in locs}
    keys = {(by_id[w["location_id"]], w["timestamp_utc"]) for w in weather if w["location_id"] in by_id}
    next_id = max([r["id"] for r in locs] or [0]) + 1
    stopped = {}
    new_sites = {}
    appended = []
    for r in responses(folder):
        run = r["run_id"]
        if run in stopped:
            continue
        site = (r["name"], r["latitude"], r["longitude"])
        d = body_object(r)
        if d is None or None in site:
            stopped[run] = r["seq"]
            continue
        if site not in known:
            if "timezone" in d and d["timezone"] is None:
                stopped[run] = r["seq"]
                continue
            known[site] = next_id
            new_sites[site] = (next_id, d.get("timezone", "UTC"), run)
            next_id += 1
        h = d.get("hourly", {})
        if not isinstance(h, dict) or any(k in h and h[k] is None for k in ARRAYS):
            stopped[run] = r["seq"]
            continue
        arrs = [h.get(k, []) for k in ARRAYS]
        n = min(len(a) for a in arrs)
        for i in range(n):
            ts = arrs[0][i]
            if ts is None or (site, ts) in keys:
                continue
            keys.add((site, ts))
            appended.append((*site, ts, num(arrs[1][i]), num(arrs[2][i]), num(arrs[3][i]), r["seq"]))
    return new_sites, appended, stopped


def named_readings(sites, readings):
    """Readings of known sites as a pandas table, with the site's name and the hour of day."""
    rows = readings.merge(sites[["id", "name"]].rename(columns={"id": "location_id"}), on="location_id")
    rows["hour"] = pd.to_numeric(rows["timestamp_utc"].str[11:13], errors="coerce").fillna(0).astype(int)
    return rows


def means(rows, keys, value):
    found = rows[rows[value].notna()].groupby(keys, dropna=False)[value].mean().reset_index()
    return list(found.itertuples(index=False, name=None))
