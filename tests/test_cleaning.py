"""Parsing rules of the cleaning step, including deliberately malformed text (made up here)."""

import pytest

from learnmart.operators import cleaning
from tests.builders import log_rows


def parse_one(spark, **values):
    raw = log_rows(spark, [(1, 1, 1, None, None)], **values)
    return cleaning.annotate_parse(raw).first()


@pytest.mark.parametrize("text,value", [("2,5", 2.5), ("3", 3.0), (" 1,43 ", 1.43), ("0", 0.0)])
def test_decimal_commas(spark, text, value):
    r = parse_one(spark, s_all_avg=text)
    assert r["_parsed_s_all_avg"] == pytest.approx(value) and r["bad_column"] is None


@pytest.mark.parametrize("text", ["1,2,3", "-", "н/д", "1d", "NaN"])
def test_bad_decimals(spark, text):
    r = parse_one(spark, s_all_avg=text)
    assert r["bad_column"] == "s_all_avg" and r["bad_value"] == text


@pytest.mark.parametrize("text,value", [(" 5", 5), ("044", 44), ("5 ", 5), ("", None), ("   ", None)])
def test_integers(spark, text, value):
    r = parse_one(spark, namer_level=text, depart=text)
    assert r["grade"] == value and r["depart_id"] == value and r["bad_column"] is None


@pytest.mark.parametrize("text", ["4.0", "н/я", "каф. 7", "99999999999"])
def test_bad_integers(spark, text):
    r = parse_one(spark, depart=text)
    assert r["bad_column"] == "depart" and r["bad_value"] == text


def test_first_failing_column_is_reported(spark):
    r = parse_one(spark, namer_level="x", depart="y", s_all_avg="z")
    assert (r["bad_column"], r["bad_value"]) == ("namer_level", "x")


def test_clean_plus_quarantine_is_input(spark, odd_dir):
    from learnmart.sources.tables import read_table
    raw = read_table(spark, odd_dir, "user_logs")
    assert cleaning.clean_user_logs(raw).count() + cleaning.quarantine_bad_log_rows(raw).count() == raw.count()


def test_normalize_is_idempotent(spark, odd_dir):
    from learnmart.sources.tables import read_table
    raw = read_table(spark, odd_dir, "user_logs").select(*cleaning.AVG_COLUMNS)
    once = cleaning.normalize_decimal_commas(raw)
    twice = cleaning.normalize_decimal_commas(once)
    assert once.exceptAll(twice).count() == 0


def test_strict_retype_fails_on_bad_value(spark):
    raw = log_rows(spark, [(1, 1, 1, "4.0", "1")])
    with pytest.raises(Exception, match="cannot convert namer_level"):
        cleaning.retype_columns(raw).collect()
    ok = cleaning.retype_columns(log_rows(spark, [(1, 1, 1, " 4", "044")], s_all_avg="2,5")).first()
    assert (ok["namer_level"], ok["depart"], ok["s_all_avg"]) == (4, 44, 2.5)


def test_latest_export_wins(spark):
    from tests.builders import T0, T1
    early = log_rows(spark, [(1, 1, 5, 3, 1), (1, 1, 5, 3, 1)], exported_at=T0)
    late = log_rows(spark, [(1, 1, 9, 4, 1), (1, 1, 7, 4, 1)], exported_at=T1)
    out = cleaning.latest_log_export(cleaning.clean_user_logs(early.unionByName(late))).collect()
    assert len(out) == 1 and (out[0]["s_all"], out[0]["grade"]) == (9, 4)
    assert cleaning.latest_log_export(cleaning.clean_user_logs(early)).count() == 1


def test_late_export_boundary(spark):
    import datetime
    from learnmart.operators.reports import late_export_share
    # ISO week 10 of 2026 runs Monday 2 March to Sunday 8 March; its export closes Tuesday 10 March.
    deadline = datetime.datetime(2026, 3, 10, 0, 0, 0)
    on_time = log_rows(spark, [(1, 10, 1, None, None)], exported_at=deadline - datetime.timedelta(microseconds=1))
    late = log_rows(spark, [(2, 10, 1, None, None)], exported_at=deadline)
    out = late_export_share(on_time.unionByName(late).unionByName(
        log_rows(spark, [(3, 54, 1, None, None)], exported_at=deadline))).collect()
    assert [(r["num_week"], r["rows"], r["late_rows"]) for r in out] == [(10, 2, 1)]


def test_code_labels(spark):
    from learnmart.operators.reports import decode_education, decode_funding
    raw = log_rows(spark, [(1, 1, 1, None, None)], name_osno="3", leveled="2").unionByName(
        log_rows(spark, [(2, 1, 1, None, None)], name_osno="1", leveled=None)).unionByName(
        log_rows(spark, [(3, 1, 1, None, None)], name_osno=None, leveled="1"))
    edu = {r["userid"]: (r["education_level"], r["education_base"]) for r in decode_education(raw).collect()}
    assert edu == {1: ("магистратура", "иное"), 2: ("иное", "бюджет"), 3: ("бакалавриат", "иное")}
    fund = {r["userid"]: r["name_osno_text"] for r in decode_funding(raw).collect()}
    assert fund == {1: "3", 2: "бюджет", 3: None}
