"""Cleaning of the raw weekly activity export.

The export is untyped text in places: grades and department codes arrive as strings, the five
weekly means use a decimal comma, and re-deliveries repeat rows or correct them later. These
operators repair the text, type the columns and split off the rows that cannot be typed.
All of them are narrow projections or filters (no shuffle), except ``latest_log_export``
which aggregates per student, course and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.functions.parsing import (comma_to_dot, double_from_text, int_from_text, is_bad,
                                        parse_decimal_comma, parse_int, trimmed)
from learnmart.sources.schemas import AVG_COLUMNS, CLEAN_USER_LOGS

# Columns checked by the cleaning casts, in the order a failure is reported.
PARSED_COLUMNS = ["namer_level", "depart"] + AVG_COLUMNS

_PARSED = "_parsed"
_BAD = "_bad"


def normalize_decimal_commas(logs: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace every "," by "." in the weekly-mean text columns; idempotent."""
    cols = cols or AVG_COLUMNS
    return logs.withColumns({c: comma_to_dot(F.col(c)) for c in cols})


def retype_columns(logs: DataFrame) -> DataFrame:
    """Strict typing of grade, department and overall weekly mean.

    The whole job fails (at execution) on the first non-NULL value that does not convert; no
    partial result is produced. The check is a filter, so it runs however the result is
    consumed (a row count included).
    """
    grade, grade_bad = parse_int(F.col("namer_level"))
    dep, dep_bad = parse_int(F.col("depart"))
    avg, avg_bad = parse_decimal_comma(F.col("s_all_avg"))

    def fail(name):
        return F.raise_error(F.concat(F.lit(f"retype_columns: cannot convert {name} value '"),
                                      F.coalesce(F.col(name), F.lit("")), F.lit("'")))

    strict = (F.when(grade_bad, fail("namer_level")).when(dep_bad, fail("depart"))
              .when(avg_bad, fail("s_all_avg")).otherwise(F.lit(True)))
    return logs.where(strict.cast("boolean")).select(
        "userid", "courseid", "num_week", "exported_at",
        grade.alias("namer_level"), dep.alias("depart"), avg.cast("float").alias("s_all_avg"))


def _stages(raw: DataFrame) -> DataFrame:
    """Raw rows plus trimmed text ``_t_<c>``, parsed value ``_v_<c>`` and flag ``_bad_<c>`` for
    every parsed column. Staged projections so each text value is trimmed and parsed once."""
    texts = {f"_t_{c}": (comma_to_dot(trimmed(F.col(c))) if c in AVG_COLUMNS
                         else trimmed(F.col(c))) for c in PARSED_COLUMNS}
    values = {f"_v_{c}": (double_from_text(F.col(f"_t_{c}")) if c in AVG_COLUMNS
                          else int_from_text(F.col(f"_t_{c}"))) for c in PARSED_COLUMNS}
    flags = {f"_bad_{c}": is_bad(F.col(f"_t_{c}"), F.col(f"_v_{c}")) for c in PARSED_COLUMNS}
    return raw.withColumns(texts).withColumns(values).withColumns(flags)


def _typed(staged: DataFrame) -> DataFrame:
    out = {"grade": F.col("_v_namer_level"), "depart_id": F.col("_v_depart")}
    out.update({f"{_PARSED}_{c}": F.col(f"_v_{c}") for c in AVG_COLUMNS})
    return staged.withColumns(out)


def _all_clean() -> Column:
    """No parsed column is bad: a conjunction of small per-column checks (kept separate so the
    optimizer can evaluate each on its own when it pushes the filter into the scan)."""
    cond = None
    for c in PARSED_COLUMNS:
        ok = ~F.col(f"_bad_{c}")
        cond = ok if cond is None else (cond & ok)
    return cond


def annotate_parse(raw: DataFrame) -> DataFrame:
    """Raw rows plus their parsed values and the first failing column (NULL when clean).

    Adds ``grade``, ``depart_id``, ``_parsed_<avg>`` doubles, ``bad_column`` and ``bad_value``.
    """
    staged = _stages(raw)
    flags = {"bad_column": F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.lit(c)) for c in PARSED_COLUMNS]),
             "bad_value": F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.col(c)) for c in PARSED_COLUMNS])}
    return _typed(staged).withColumns(flags)


def _clean_projection(annotated: DataFrame) -> DataFrame:
    cols = []
    for field in CLEAN_USER_LOGS.fields:
        name = field.name
        if name in AVG_COLUMNS:
            cols.append(F.col(f"{_PARSED}_{name}").alias(name))
        else:
            cols.append(F.col(name))
    return annotated.select(*cols)


def parsed_log_rows(raw: DataFrame) -> DataFrame:
    """``annotate_parse`` without its working columns: to be stored once and split afterwards."""
    return annotate_parse(raw).select(*raw.columns, "grade", "depart_id", *[f"{_PARSED}_{c}" for c in AVG_COLUMNS],
                                      "bad_column", "bad_value")


def split_parsed_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows, as from ``clean_user_logs``, and rejected ones, as from ``quarantine_bad_log_rows``."""
    return (_clean_projection(parsed.where("bad_column IS NULL")),
            parsed.where("bad_column IS NOT NULL").select("userid", "courseid", "num_week", "exported_at",
                                                          "bad_column", "bad_value"))


def clean_user_logs(raw: DataFrame) -> DataFrame:
    """Typed log rows: decimal commas repaired, grade and department parsed as integers.

    Rows with any present-but-unparsable value are left out (see ``quarantine_bad_log_rows``);
    repeats and out-of-range values are kept. Text is trimmed and empty text is NULL before
    parsing.
    """
    return _clean_projection(_typed(_stages(raw)).where(_all_clean()))


def quarantine_bad_log_rows(raw: DataFrame) -> DataFrame:
    """Raw rows rejected by the cleaning casts, with the first failing column and its text."""
    return (annotate_parse(raw)
            .where(~_all_clean())
            .select("userid", "courseid", "num_week", "exported_at", "bad_column", "bad_value"))


def latest_log_export(clean: DataFrame) -> DataFrame:
    """One row per (student, course, week): the one from the latest export.

    Identical rows at the latest export collapse to one; differing ones are broken by the largest
    ``s_all`` (NULL lowest) and then by the remaining columns, so the choice is deterministic.
    The choice is a ``max`` over the struct of the chosen columns, which aggregates partially on
    the map side, so repeated deliveries of one key never gather in a single task.
    """
    keys = ["userid", "courseid", "num_week"]
    rest = ["s_all", "grade", "depart_id", "exported_at"]
    chosen = F.max(F.struct("exported_at", "s_all", "grade", "depart_id"))
    return (clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()
                        & F.col("num_week").isNotNull())
            .groupBy(*keys).agg(chosen.alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest]))


def graded_rows(clean: DataFrame) -> DataFrame:
    """Clean rows that carry any grade, in range or not."""
    return clean.where(F.col("grade").isNotNull())


VALID_GRADES = (2, 3, 4, 5)


def filter_grades(clean: DataFrame, grades=VALID_GRADES) -> DataFrame:
    """Clean rows whose grade is in ``grades`` (default: the valid grades 2..5)."""
    return clean.where(F.col("grade").isin(list(grades)))
