"""Shared DuckDB SQL fragments stating the cleaning rules, used by the expected-result SQL of the
jobs. The tables are expected as views under their own names."""

from __future__ import annotations

AVG = ["s_all_avg", "s_course_viewed_avg", "s_q_attempt_viewed_avg",
       "s_a_course_module_viewed_avg", "s_a_submission_status_viewed_avg"]
PARSED = ["namer_level", "depart"] + AVG


def _trimmed(c: str) -> str:
    return rf"NULLIF(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '')"


def _text(c: str) -> str:
    return f"replace({_trimmed(c)}, ',', '.')" if c in AVG else _trimmed(c)


def _parse(c: str) -> str:
    if c in AVG:
        return (rf"CASE WHEN regexp_matches(t_{c}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                f"THEN TRY_CAST(t_{c} AS DOUBLE) END")
    return f"CASE WHEN regexp_matches(t_{c}, '^[+-]?[0-9]+$') THEN TRY_CAST(t_{c} AS INTEGER) END"


_BAD = " ".join(f"WHEN t_{c} IS NOT NULL AND p_{c} IS NULL THEN '{c}'" for c in PARSED)
_BAD_VALUE = " ".join(f"WHEN t_{c} IS NOT NULL AND p_{c} IS NULL THEN {c}" for c in PARSED)

# CTEs: parsed_logs (raw rows + parse results + bad_column/bad_value) and clean_logs.
CLEAN_LOGS_CTES = (
    "logs_text AS (SELECT *, " + ", ".join(f"{_text(c)} AS t_{c}" for c in PARSED)
    + " FROM user_logs), "
    "logs_typed AS (SELECT *, " + ", ".join(f"{_parse(c)} AS p_{c}" for c in PARSED)
    + " FROM logs_text), "
    f"parsed_logs AS (SELECT *, CASE {_BAD} END AS bad_column, CASE {_BAD_VALUE} END AS bad_value "
    "FROM logs_typed), "
    "clean_logs AS (SELECT courseid, userid, num_week, s_all, p_s_all_avg AS s_all_avg, "
    "s_course_viewed, p_s_course_viewed_avg AS s_course_viewed_avg, "
    "s_q_attempt_viewed, p_s_q_attempt_viewed_avg AS s_q_attempt_viewed_avg, "
    "s_a_course_module_viewed, p_s_a_course_module_viewed_avg AS s_a_course_module_viewed_avg, "
    "s_a_submission_status_viewed, p_s_a_submission_status_viewed_avg AS s_a_submission_status_viewed_avg, "
    "p_namer_level AS grade, name_vatt, p_depart AS depart_id, name_osno, name_formopril, leveled, "
    "num_sem, kurs, date_vatt, exported_at FROM parsed_logs WHERE bad_column IS NULL)"
)

# The build time used by the mart jobs when none is given: the latest export in the logs.
RUN_TS = "(SELECT max(exported_at) FROM user_logs)"


def with_clean(sql: str) -> str:
    """Prefix a query over ``clean_logs`` / ``parsed_logs`` with the cleaning CTEs."""
    return f"WITH {CLEAN_LOGS_CTES} {sql}"


def ratio2(num: str, den: str, precision: int) -> str:
    """Exact two-place ratio of non-negative integers, rounded half up, as DECIMAL(precision,2)."""
    return (f"CASE WHEN {den} > 0 THEN CAST(CAST((200 * CAST({num} AS HUGEINT) + {den}) // (2 * {den}) "
            f"AS DOUBLE) / 100 AS DECIMAL({precision},2)) END")
