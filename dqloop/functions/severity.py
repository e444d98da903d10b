"""Severity constants and the score bands built on them.

The numbers are the scoring model's published parameters:

* sort rank: CRITICAL 1, HIGH 2, MEDIUM 3, LOW 4
* flat penalty per open issue: 20, 10, 7, 3
* volume model, cost of an issue's presence: 8, 4, 2, 1
* volume model, cost per 1% of rows affected: 1.5, 1.0, 0.7, 0.3
* impact level: HIGH, HIGH, MEDIUM, LOW
* risk bands on a 0-100 score: at least 90 LOW, 75 MEDIUM, 50 HIGH, else CRITICAL
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
RANK = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
FLAT_PENALTY = {"CRITICAL": 20, "HIGH": 10, "MEDIUM": 7, "LOW": 3}
PRESENCE_COST = {"CRITICAL": Decimal("8"), "HIGH": Decimal("4"), "MEDIUM": Decimal("2"), "LOW": Decimal("1")}
PCT_COST = {"CRITICAL": Decimal("1.5"), "HIGH": Decimal("1.0"), "MEDIUM": Decimal("0.7"), "LOW": Decimal("0.3")}
IMPACT_LEVEL = {"CRITICAL": "HIGH", "HIGH": "HIGH", "MEDIUM": "MEDIUM", "LOW": "LOW"}
RISK_BANDS = ((90, "LOW"), (75, "MEDIUM"), (50, "HIGH"))


def _lookup(c: Column, table: dict, cast: str | None = None) -> Column:
    out = None
    for key, value in table.items():
        lit = F.lit(value) if cast is None else F.lit(value).cast(cast)
        out = F.when(c == key, lit) if out is None else out.when(c == key, lit)
    return out


def severity_rank(c: Column) -> Column:
    return _lookup(c, RANK)


def presence_cost(c: Column) -> Column:
    return _lookup(c, PRESENCE_COST, "decimal(4,1)")


def pct_cost(c: Column) -> Column:
    return _lookup(c, PCT_COST, "decimal(4,1)")


def impact_level(c: Column) -> Column:
    return _lookup(c, IMPACT_LEVEL)


def risk_band(score: Column) -> Column:
    """Risk band of a 0-100 score (NULL stays NULL)."""
    out = None
    for floor, band in RISK_BANDS:
        out = F.when(score >= floor, band) if out is None else out.when(score >= floor, band)
    return out.when(score.isNotNull(), "CRITICAL")
