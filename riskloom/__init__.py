"""Behavioural risk scoring of authentication events on Spark.

The package compares every login with the same account's own history (new
devices, new locations, dormancy, bursts of failures and physically impossible
travel), combines eight weighted rules into a composite score and a risk tier,
and builds a ranked investigation queue with plain-English reasons.

Everything is a ``DataFrame -> DataFrame`` transformation over Spark's built-in
functions, so Catalyst plans the work and executors do it.
"""

from riskloom.config import RuleConfig, ScaleConfig

__all__ = ["RuleConfig", "ScaleConfig"]
