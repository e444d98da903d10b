"""dqloop: a Spark-native data-quality loop.

Detect rule violations in raw tables, score each table's health, plan and
gate repairs, apply the approved ones parents first, validate the result and
keep an audit trail -- all as ordinary DataFrame transformations.
"""

__version__ = "0.1.0"
