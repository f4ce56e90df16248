"""Fixed schemas of the warehouse tables and their side inputs.

Readers apply these schemas instead of inferring them, so a malformed file
fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
COORD = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOGIN_EVENTS = _schema(
    ("event_id", LONG),
    ("user_id", LONG),
    ("device_id", LONG),
    ("location_id", LONG),
    ("application_id", LONG),
    ("event_timestamp", TS),
    ("login_status", STR),
    ("ip_address", STR),
    ("received_at", TS),
)

APP_USERS = _schema(
    ("user_id", LONG),
    ("username", STR),
    ("full_name", STR),
    ("department", STR),
    ("role", STR),
    ("created_at", TS),
)

USER_DEVICES = _schema(
    ("device_id", LONG),
    ("device_fingerprint", STR),
    ("device_type", STR),
    ("os", STR),
    ("first_seen", TS),
)

GEO_LOCATIONS = _schema(
    ("location_id", LONG),
    ("city", STR),
    ("country", STR),
    ("latitude", COORD),
    ("longitude", COORD),
)

APPLICATIONS = _schema(
    ("application_id", LONG),
    ("app_name", STR),
    ("sensitivity_level", STR),
)

ANALYST_VERDICTS = _schema(
    ("verdict_id", LONG),
    ("event_id", LONG),
    ("analyst", STR),
    ("verdict", STR),
    ("decided_at", TS),
    ("note", STR),
)

VPN_EXIT_NODES = _schema(
    ("node_id", LONG),
    ("ip_address", STR),
    ("provider", STR),
    ("listed_at", TS),
    ("delisted_at", TS),
)

LOCATION_ALLOWLIST = _schema(
    ("user_id", LONG),
    ("location_id", LONG),
    ("added_by", STR),
    ("added_at", TS),
)

INCIDENT_PLANS = _schema(
    ("incident_id", LONG),
    ("kind", STR),
    ("user_id", LONG),
    ("silence_from", TS),
    ("planned_at", TS),
)

INCIDENT_EVENTS = _schema(
    ("incident_event_id", LONG),
    ("incident_id", LONG),
    ("user_id", LONG),
    ("device_id", LONG),
    ("location_id", LONG),
    ("application_id", LONG),
    ("event_timestamp", TS),
    ("login_status", STR),
    ("ip_address", STR),
)

SCHEMAS: dict[str, T.StructType] = {
    "login_events": LOGIN_EVENTS,
    "app_users": APP_USERS,
    "user_devices": USER_DEVICES,
    "geo_locations": GEO_LOCATIONS,
    "applications": APPLICATIONS,
    "analyst_verdicts": ANALYST_VERDICTS,
    "vpn_exit_nodes": VPN_EXIT_NODES,
    "location_allowlist": LOCATION_ALLOWLIST,
    "incident_plans": INCIDENT_PLANS,
    "incident_events": INCIDENT_EVENTS,
}

# The five warehouse tables, dimensions first (the order a load writes them in).
WAREHOUSE_TABLES = ("app_users", "user_devices", "geo_locations", "applications", "login_events")



def stored_schema(name: str) -> T.StructType:
    """The columns that the warehouse keeps of a table: all but the fact's arrival time."""
    return T.StructType([f for f in SCHEMAS[name].fields if f.name != "received_at"])


# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "app_users": "user_id",
    "user_devices": "device_id",
    "geo_locations": "location_id",
    "applications": "application_id",
    "login_events": "event_id",
}

# Fact column -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "user_id": ("app_users", "user_id"),
    "device_id": ("user_devices", "device_id"),
    "location_id": ("geo_locations", "location_id"),
    "application_id": ("applications", "application_id"),
}

# Columns that must hold a value.
REQUIRED_COLUMNS = (
    ("app_users", "username"),
    ("user_devices", "device_fingerprint"),
    ("applications", "app_name"),
    ("login_events", "event_timestamp"),
    ("login_events", "login_status"),
)

# Columns that must be unique besides the primary keys.
UNIQUE_COLUMNS = (
    ("app_users", "username"),
    ("user_devices", "device_fingerprint"),
    ("applications", "app_name"),
)

# Length limits of the warehouse string columns, in Unicode code points.
LENGTH_LIMITS = (
    ("app_users", "username", 50),
    ("app_users", "full_name", 100),
    ("app_users", "department", 50),
    ("app_users", "role", 50),
    ("user_devices", "device_fingerprint", 100),
    ("user_devices", "device_type", 30),
    ("user_devices", "os", 30),
    ("geo_locations", "city", 100),
    ("geo_locations", "country", 100),
    ("applications", "app_name", 100),
    ("applications", "sensitivity_level", 20),
    ("login_events", "login_status", 20),
    ("login_events", "ip_address", 45),
)

# Coordinates are stored as decimal(9,6): three integer digits, six decimals.
COORDINATE_COLUMNS = (("geo_locations", "latitude"), ("geo_locations", "longitude"))
