"""Column functions on hand-computed cases, odd values included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import (RISK_SCORECARD, add_interval, cohort_filter, encode_survey_row,
                               hours_between, ntz_from_micros, ntz_micros,
                               iso_time, parse_object, strict_iso_time,
                               survey_date, survey_fields, to_flag)
from rivulet.functions import times
from rivulet.functions.scoring import FLAGSHIP_COHORT
from rivulet.plans.sessions import FUNNEL_STEPS, funnel_depth
from rivulet.schemas import STAGED_SURVEY


def test_yes_flags(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("No",), ("Maybe",), (None,), (" Yes",)], "t string")
    assert [r.f for r in df.select(to_flag("t").alias("f")).collect()] == [True, False, False, False,
                                                                             False, False]


def test_iso_times(spark):
    # Made-up time texts for the test, most deliberately malformed.
    texts = ["2025-03-14T10:00:00", "2025-03-14T10:00:00.123456", "", None, "bad",
             "2025-02-30T10:00:00", "2025-03-14T10:00:00+03:00", "14/03/2025 10:00",
             "2025-13-01T10:00:00", "2025-03-14T10:00:00.1234567", " 2025-03-14T10:00:00",
             "2025-03-14T10:00:00\n", "２０２５-03-14T10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(iso_time("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2025, 3, 14, 10, 0)
    assert got[1] == dt.datetime(2025, 3, 14, 10, 0, 0, 123456)
    assert got[2:] == [None] * (len(texts) - 2)


def test_strict_iso_time_raises_on_bad_text(spark):
    # Made-up malformed text for the test.
    df = spark.createDataFrame([("bad",)], "t string")
    with pytest.raises(Exception):
        df.select(strict_iso_time("t")).collect()
    ok = spark.createDataFrame([("",), (None,)], "t string")
    assert [r[0] for r in ok.select(strict_iso_time("t")).collect()] == [None, None]


def test_survey_dates(spark):
    # Made-up answer times for the test, some deliberately unreadable.
    texts = ["8/27/2014 11:29", "2014-08-27 11:29:31", "08/07/2014 1:29", "2/30/2014 1:00",
             "unknown", "", None, "2014-08-27T11:29:31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(survey_date("t").alias("d")).collect()]
    assert got == [dt.date(2014, 8, 27), dt.date(2014, 8, 27), dt.date(2014, 8, 7)] + [None] * 5


def test_add_interval_crosses_the_year(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23, 30), 60)], "ts timestamp_ntz, n int")
    assert df.select(add_interval(F.col("ts"), F.col("n"), "MINUTE").alias("x")).first().x == \
        dt.datetime(2026, 1, 1, 0, 30)


def _staged_row(**values):
    row = {f.name: None for f in STAGED_SURVEY.fields}
    row.update(values)
    return tuple(row[f.name] for f in STAGED_SURVEY.fields)


def test_scorecard_cases(spark):
    top = dict(family_history=True, treatment=True, coping_struggles=True, growing_stress="Yes",
               change_habits="Yes", mental_health_history="Yes", mood_swings="High",
               work_interest="Yes", social_weakness="Yes", mental_health_interview="Yes",
               care_options="Yes")
    middle = dict(family_history=False, treatment=False, coping_struggles=False,
                  growing_stress="Maybe", change_habits="Maybe", mental_health_history="Maybe",
                  mood_swings="Medium", work_interest="Maybe", social_weakness="Maybe",
                  mental_health_interview="Maybe", care_options="Not sure")
    wrong = dict(care_options="Maybe", mood_swings="Yes")
    df = spark.createDataFrame([_staged_row(**top), _staged_row(**middle), _staged_row(),
                                _staged_row(**wrong)], STAGED_SURVEY)
    assert [r.s for r in df.select(RISK_SCORECARD.score().alias("s")).collect()] == [95, 40, 0, 0]
    assert RISK_SCORECARD.max_score == 95


def test_cohort_filter_is_exact(spark):
    rows = [_staged_row(gender="Female", country="United States"),
            _staged_row(gender="female", country="United States"),
            _staged_row(gender="Female", country=None),
            _staged_row(gender="Female ", country="United States")]
    df = spark.createDataFrame(rows, STAGED_SURVEY)
    assert df.where(cohort_filter(FLAGSHIP_COHORT)).count() == 1


def test_survey_json_leaves_out_nulls(spark):
    rows = [_staged_row(id=2), _staged_row(),
            _staged_row(id=5, answer_date=dt.date(2025, 1, 2), gender='Fe"male\n', self_employed=True,
                        social_weakness="Ещё")]
    df = spark.createDataFrame(rows, STAGED_SURVEY)
    values = [r.value for r in df.select(encode_survey_row().alias("value")).collect()]
    assert values[0] == '{"id":2}'
    assert values[1] == "{}"
    decoded = json.loads(values[2])
    assert decoded == {"id": 5, "answer_date": "2025-01-02", "gender": 'Fe"male\n',
                       "self_employeed": True, "social_weaknes": "Ещё"}
    assert "Ещё" in values[2] and '": ' not in values[2] and '", "' not in values[2]


def test_payload_fields_need_the_right_json_type(spark):
    # Made-up payloads for the test: a good one, wrong types, cut-off JSON, a non-object.
    payloads = ['{"id":5,"answer_date":"2025-01-02","gender":"Female","treatment":true,"self_employeed":false}',
                '{"id":"5","gender":5,"treatment":"true","answer_date":"2025-13-40"}',
                '{"id":', '', '[1,2]', '{"id":null,"extra":1}']
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    parsed = df.select(parse_object(F.col("v")).alias("o")).select(
        F.col("o").isNotNull().alias("ok"), *survey_fields(F.col("o")))
    rows = parsed.collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, True]
    assert (rows[0].id, rows[0].answer_date, rows[0].gender, rows[0].treatment, rows[0].self_employed) == \
        (5, dt.date(2025, 1, 2), "Female", True, False)
    assert (rows[1].id, rows[1].gender, rows[1].treatment, rows[1].answer_date) == (None, None, None, None)
    assert rows[5].id is None


def test_funnel_depth_is_an_ordered_subsequence(spark):
    lists = [["search", "x", "to_product", "to_cart", "buy"], ["buy", "search"], [],
             ["search", "to_cart", "to_product"], ["Search", "to_product"], ["search", None, "to_product"]]
    df = spark.createDataFrame([(a,) for a in lists], T.StructType([T.StructField("a", T.ArrayType(T.StringType()))]))
    got = [r.d for r in df.select(funnel_depth(F.col("a"), FUNNEL_STEPS).alias("d")).collect()]
    assert got == [4, 1, 0, 2, 0, 2]


def test_time_differences_ignore_the_session_zone(spark):
    # Made-up times across the 2025 daylight-saving change in New York.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09T01:30:00", "2025-03-09T03:30:00")], "a string, b string")
        row = df.select(hours_between(iso_time("a"), iso_time("b")).alias("h"),
                        ntz_from_micros(ntz_micros(iso_time("b"))).alias("b")).first()
        assert row.h == 2.0 and row.b == dt.datetime(2025, 3, 9, 3, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_document_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Berlin"):  # 02:30 does not exist on that day in Berlin
            spark.conf.set("spark.sql.session.timeZone", name)
            time = times.iso_time(F.lit("2025-03-30T02:30:00.250"))
            row = spark.range(1).select(times.iso_text(time), times.iso_text(times.ntz_hour(time))).first()
            assert tuple(row) == ("2025-03-30T02:30:00.25", "2025-03-30T02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
