"""Current records of landed files against plain Python; lines are made up for the tests."""

import datetime as dt
import os
from collections import defaultdict

import plain
from helpers import rows

from dqloop.plans.current_records import landed_record_merge


def expected(folder):
    current, versions = {}, defaultdict(int)
    for target, name, n, landed, (key, *_) in plain.landed_records(folder):
        if key is not None:
            versions[target, key] += 1
            current[target, key] = max(current.get((target, key), (landed, "", 0)), (landed, name, n))
    return sorted((t, k, *v[1:], versions[t, k]) for (t, k), v in current.items())


def test_current_records_equal_reading_files_in_order(spark, data_root):
    for folder in plain.folders(data_root):
        assert sorted(map(tuple, landed_record_merge(spark, folder).collect())) == expected(folder)


def _lines(*files):
    return [(0, name, "raw_products", n, landed, line) for name, landed, lines in files for n, line in enumerate(["header", *lines], 1)]
