"""Login scoring as a plain loop over each account's events, to compare the Spark jobs with."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

SCORE_FIELDS = (
    "event_id", "composite_score", "risk_tier", "pts_failed_login", "pts_new_device", "pts_unusual_location",
    "pts_after_hours", "pts_many_failures", "pts_sensitive_app_risky_context", "pts_dormant_reactivation",
    "pts_impossible_travel", "device_seen_before", "location_seen_before", "days_since_last_login",
    "failures_same_day", "impossible_travel_flag", "distance_km", "hours_since_prev", "prev_city",
)

KEPT_FIELDS = ("user_id", "device_id", "location_id", "application_id", "event_timestamp", "login_status")


def distance(a: dict, b: dict) -> float | None:
    """Great-circle distance in km between two places, None if a coordinate is missing."""
    values = [a["latitude"], a["longitude"], b["latitude"], b["longitude"]]
    if any(v is None for v in values):
        return None
    lat1, lon1, lat2, lon2 = (math.radians(float(v)) for v in values)
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def tier(score: int) -> str:
    return "CRITICAL" if score >= 80 else "HIGH" if score >= 50 else "MEDIUM" if score >= 25 else "LOW"


def plain_scores(wh, exits: frozenset[str] = frozenset(), allowed: frozenset[tuple] = frozenset()) -> list[dict]:
    """Score every event.

    Legs that touch an address in ``exits``, or join two places ``allowed`` for the user, never
    count as impossible travel.
    """
    tables = {name: [r.asDict() for r in df.collect()] for name, df in wh.as_dict().items()}
    users = {r["user_id"]: r for r in tables["app_users"]}
    devices = {r["device_id"]: r for r in tables["user_devices"]}
    places = {r["location_id"]: r for r in tables["geo_locations"]}
    apps = {r["application_id"]: r for r in tables["applications"]}
    accounts = defaultdict(list)
    for e in {r["event_id"]: r for r in tables["login_events"]}.values():
        known = e["user_id"] in users and e["device_id"] in devices
        if known and e["location_id"] in places and e["application_id"] in apps:
            accounts[e["user_id"]].append(e)
    return [row for events in accounts.values() for row in _account(events, places, apps, exits, allowed)]


def _account(events: list[dict], places: dict, apps: dict, exits: frozenset[str], allowed: frozenset[tuple]) -> list[dict]:
    events.sort(key=lambda e: (e["event_timestamp"], e["event_id"]))
    failures = Counter(e["event_timestamp"].date() for e in events if e["login_status"] == "failure")
    first_device, first_place, previous, success, out = {}, {}, None, None, []
    for e in events:
        at = e["event_timestamp"]
        device_known = first_device.setdefault(e["device_id"], at) < at
        place_known = first_place.setdefault(e["location_id"], at) < at
        days = None if previous is None else (at - previous).total_seconds() / 86400
        flag = km = hours = city = None
        if e["login_status"] == "success":
            flag, here = False, places[e["location_id"]]
            if success is not None:
                there = places[success["location_id"]]
                km, city = distance(there, here), there["city"]
                hours = (at - success["event_timestamp"]).total_seconds() / 3600
                flag = km is not None and hours > 0 and km / hours > 900 and km > 300
                if exits & {(x["ip_address"] or "").strip(" ") for x in (e, success)}:
                    flag = False
                if {(e["user_id"], x["location_id"]) for x in (e, success)} <= allowed:
                    flag = False
            success = e
        old = days is not None
        risky = not device_known or not place_known or (old and days >= 60)
        points = [
            10 * (e["login_status"] == "failure"),
            20 * (old and not device_known),
            25 * (old and not place_known),
            10 * (at.hour >= 22 or at.hour < 6),
            30 * (failures[at.date()] >= 5),
            15 * (apps[e["application_id"]]["sensitivity_level"] == "high" and old and risky),
            35 * (old and days >= 60),
            40 * bool(flag),
        ]
        total = sum(points)
        values = (
            e["event_id"], total, tier(total), *points, device_known, place_known, days, failures[at.date()], flag, km, hours, city,
        )
        out.append(dict(zip(SCORE_FIELDS, values)) | {k: e[k] for k in KEPT_FIELDS} | {"previous_at": previous})
        previous = at
    return out
