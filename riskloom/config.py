"""Rule weights, thresholds and scale settings.

The defaults are the production scoring rules. Every number a rule uses lives
here, so an alternative configuration can be scored side by side with the
default one (see ``reports.rule_config_diff``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RuleConfig:
    """Weights and thresholds of the eight scoring rules and the four tiers."""

    # Points per rule, in rule order.
    failed_login_points: int = 10
    new_device_points: int = 20
    unusual_location_points: int = 25
    after_hours_points: int = 10
    many_failures_points: int = 30
    sensitive_app_points: int = 15
    dormant_points: int = 35
    impossible_travel_points: int = 40

    # After-hours is an hour below ``day_start_hour`` or at/after ``day_end_hour``.
    day_start_hour: int = 6
    day_end_hour: int = 22
    # A user-day with at least this many failures is a burst.
    burst_failures: int = 5
    # A gap of at least this many days is dormancy (also used by the sensitive-app rule).
    dormant_days: float = 60.0
    # A leg is impossible above this speed and beyond this distance.
    max_speed_kmh: float = 900.0
    min_distance_km: float = 300.0

    # Tier floors on the composite score.
    critical_floor: int = 80
    high_floor: int = 50
    medium_floor: int = 25

    # Exact status and sensitivity values the rules match (case-sensitive, untrimmed).
    success_status: str = "success"
    failure_status: str = "failure"
    high_sensitivity: str = "high"

    def with_overrides(self, **changes) -> "RuleConfig":
        return replace(self, **changes)


@dataclass(frozen=True)
class ScaleConfig:
    """How scoring splits the login history across tasks.

    An account with more than ``chunk_rows`` events is cut into time chunks of
    roughly that many events, so no single task holds a whole hot account.
    A task needs about 2 KB of memory per event, for sorting and windows, and
    may get a few chunks at once; the defaults keep it near 1 GB on any number of events.
    """

    chunk_rows: int = 100_000
    # The history shuffle gets at least one partition per this many events.
    rows_per_partition: int = 250_000
    # Dimensions at most this many rows are broadcast; larger ones are shuffle-joined.
    broadcast_max_rows: int = 2_000_000


DEFAULT_RULES = RuleConfig()
DEFAULT_SCALE = ScaleConfig()
