"""The dashboard table against brute force on made-up activity, unknown departments and missing values included."""

import itertools
import random

from learnmart.operators.cleaning import clean_user_logs
from learnmart.operators.dashboards import activity_cube
from tests.builders import departments, log_rows


def test_every_subtotal_on_its_own(spark):
    random.seed(4)
    pick = lambda *values: random.choice(values)
    rows = {(course, funding): [(pick(1, 2, 3, None), pick(6, 7, None), pick(0, 5, None), None, pick(1, 2, 3, 9, None)) for _ in range(12)]
            for course in (1, 2, None) for funding in ("1", "2", None)}
    logs = None
    for (course, funding), own in rows.items():
        part = log_rows(spark, own, course=course, name_osno=funding)
        logs = part if logs is None else logs.unionByName(part)
    names, labels = {1: "A", 2: "B", 3: "A"}, {"1": "бюджет", "2": "контракт"}
    expected = {}
    for kept in itertools.product((True, False), repeat=3):
        groups = {}
        for (course, funding), own in rows.items():
            for user, week, events, _, department in own:
                values = (names.get(department), labels.get(funding), week)
                groups.setdefault(tuple(v if k else None for k, v in zip(kept, values, strict=True)), []).append((user, course, events))
        for key, found in groups.items():
            users, courses, events = ({x for x in column if x is not None} if i < 2 else [x for x in column if x is not None]
                                      for i, column in enumerate(zip(*found, strict=True)))
            expected[kept + key] = (len(users), len(courses), sum(events) if events else None, sum(events) / len(events) if events else None)
    cube = activity_cube(clean_user_logs(logs), departments(spark, tuple(names.items())))
    got = cube.collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == expected and len(got) == len(expected)
    # Grouping sets would hold every row eight times in one task.
    assert "spark_grouping_id" not in cube._jdf.queryExecution().optimizedPlan().toString()
    assert activity_cube(clean_user_logs(logs.limit(0)), departments(spark)).count() == 0
