"""Warehouse refreshes from made-up CSV deliveries."""

import pytest

from riskloom.plans.warehouse import refresh_from_csv
from riskloom.sources.deliveries import read_delivery
from riskloom.sources.store import new_folder, read_published

FILES = {
    "app_users": 'role,username,department,full_name,user_id\n,"Ann, ""A""",x,"two\nlines",1\n" pad ",bob,"",Bob,2\n',
    "user_devices": "device_id,device_fingerprint,device_type,os\n1,d1,,\n",
    "geo_locations": "location_id,city,country,latitude,longitude\n1,Zürich,CH,47.3769,8.5417\n",
    "applications": "sensitivity_level,app_name,application_id,unknown\nhigh,vault,1,x\n",
    "login_events": (
        "event_timestamp,event_id,user_id,device_id,location_id,application_id,login_status,ip_address\n"
        "2026-01-01 10:00:00.123456,1,1,1,1,1,success,\n2026-01-02 10:00:00,2,2,1,,1,failure,::1\n"
    ),
}
LOAD_TIME = "2026-07-02 00:00:00"


def deliver(folder, changes=()):
    for name, text in (FILES | dict(changes)).items():
        (folder / name).mkdir(parents=True)
        (folder / name / "part.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_deliveries(spark, tmp_path):
    root = new_folder(spark, "csv-warehouse")
    refused = {
        "geo_locations": FILES["geo_locations"].replace("47.3769", "4700.1"),
        "login_events": FILES["login_events"] + "2026-01-03 10:00:00,2,9,1,1,1,success,\n",
    }
    nothing = refresh_from_csv(spark, deliver(tmp_path / "0", refused), root, LOAD_TIME).collect()
    assert {(r["published"], r["warehouse_rows"]) for r in nothing} == {(False, 0)}
    report = {r["table_name"]: tuple(r)[1:] for r in refresh_from_csv(spark, deliver(tmp_path / "1"), root, LOAD_TIME).collect()}
    assert report == {n: (k, 0, True, k) for n, k in zip(FILES, (2, 1, 1, 1, 2))}
    users = read_published(spark, root, "app_users").orderBy("user_id").collect()
    assert [tuple(u)[:5] for u in users] == [(1, 'Ann, "A"', "two\nlines", "x", None), (2, "bob", "Bob", None, " pad ")]
    assert {str(u["created_at"]) for u in users} == {LOAD_TIME}
    assert str(read_published(spark, root, "login_events").first()["event_timestamp"]) == "2026-01-01 10:00:00.123456"

    again = {r["table_name"]: tuple(r)[1:] for r in refresh_from_csv(spark, deliver(tmp_path / "2", refused), root, LOAD_TIME).collect()}
    # The repeated event id counts for both of its rows, and one row has an unknown user.
    assert again["login_events"] == (3, 3, False, 2) and again["geo_locations"] == (1, 1, False, 1)


def test_missing_columns_are_refused(spark, tmp_path):
    folder = deliver(tmp_path, {"applications": "app_name,application_id\nvault,1\n"})
    with pytest.raises(ValueError, match="sensitivity_level"):
        read_delivery(spark, f"{folder}/applications", "applications", LOAD_TIME)
