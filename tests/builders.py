"""Small hand-built inputs for tests (all values are invented)."""

from __future__ import annotations

import datetime

from learnmart.sources.schemas import (COMPETENCIES, COMPETENCY_KNOWLEDGE, DEPARTMENTS, EMPLOYEES,
                                       GRAPH_EDITS, KNOWLEDGE, POSITION_ASSIGNMENTS, POSITION_COMPETENCY,
                                       POSITIONS, RAW_USER_LOGS)

T0 = datetime.datetime(2026, 6, 1, 3, 0, 0)
T1 = datetime.datetime(2026, 6, 8, 3, 0, 0)


def log_rows(spark, rows, course=1, exported_at=T0, **fixed):
    """Raw log rows from (userid, num_week, s_all, namer_level, depart) tuples."""
    names = [f.name for f in RAW_USER_LOGS.fields]
    out = []
    for userid, week, s_all, grade, depart in rows:
        r = dict.fromkeys(names)
        r.update(courseid=course, userid=userid, num_week=week, s_all=s_all,
                 namer_level=None if grade is None else str(grade),
                 depart=None if depart is None else str(depart), exported_at=exported_at)
        r.update(fixed)
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, RAW_USER_LOGS)


def departments(spark, rows=((1, "D1"), (2, "D2"))):
    return spark.createDataFrame(list(rows), DEPARTMENTS)


def skills_tables(spark, comp_req, pos_req, employees, n_knowledge=10, n_comp=8, n_pos=5):
    """The six skills tables from requirement dicts and an employee -> knowledge ids dict."""
    return {
        "knowledge": spark.createDataFrame([(i, f"k{i}") for i in range(1, n_knowledge + 1)], KNOWLEDGE),
        "competencies": spark.createDataFrame([(i, f"c{i}") for i in range(1, n_comp + 1)], COMPETENCIES),
        "positions": spark.createDataFrame([(i, f"p{i}") for i in range(1, n_pos + 1)], POSITIONS),
        "competency_knowledge": spark.createDataFrame(
            [(c, k) for c, ks in comp_req.items() for k in ks], COMPETENCY_KNOWLEDGE),
        "position_competency": spark.createDataFrame(
            [(p, c) for p, cs in pos_req.items() for c in cs], POSITION_COMPETENCY),
        "employees": spark.createDataFrame(
            [(e, f"Employee {e}", k) for e, ks in employees.items() for k in ks], EMPLOYEES),
    }


def graph_edits(spark, rows):
    """Edits from (edit_id, kind, employee_id, full_name, position_id, competency_id, knowledge_id)."""
    return spark.createDataFrame([(*r, T1) for r in rows], GRAPH_EDITS)


def assignments(spark, pairs):
    return spark.createDataFrame([(e, p, T0) for e, p in pairs], POSITION_ASSIGNMENTS)
