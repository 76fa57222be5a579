"""Sources and sinks: CSV round trips, replace and append semantics, dated snapshots."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import survey
from rivulet.schemas import RAW_TO_STAGED, STAGED_SURVEY
from rivulet.sinks.keyed import compact, read_keyed, upsert
from rivulet.sinks.tables import TableTarget, append_table, finish_replacement, read_table, replace_table, write_csv
from rivulet.sources.csv import read_csv


def _rows():
    # Made-up survey rows for the test, with awkward text: commas, quotes, new lines,
    # outer spaces, empty text next to null, non-ASCII, and a header-like row.
    base = {f.name: None for f in STAGED_SURVEY.fields}
    rows = [
        {**base, "id": 1, "answer_date": dt.date(2025, 1, 2), "gender": "Female",
         "country": "Côte d'Ivoire, \"North\"", "occupation": "line one\nline two",
         "self_employed": True, "days_indoors": " 1-14 days ", "care_options": ""},
        {**base, "id": 2, "gender": "", "country": "United States", "treatment": False},
        {**base, "gender": "gender", "country": "country", "occupation": "occupation"},
        {**base},
    ]
    return [tuple(r[f.name] for f in STAGED_SURVEY.fields) for r in rows]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    df = spark.createDataFrame(_rows() * 2, STAGED_SURVEY)
    path = survey.export_snapshot(df, scratch, dt.date(2025, 6, 5))
    assert path.endswith("2025/06/05/survey_export.csv")
    back = survey.read_snapshot(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_replaces_only_its_date(spark, scratch):
    df = spark.createDataFrame(_rows(), STAGED_SURVEY)
    first = survey.export_snapshot(df, scratch, dt.date(2025, 6, 4))
    survey.export_snapshot(df, scratch, dt.date(2025, 6, 5))
    survey.export_snapshot(df.limit(1), scratch, dt.date(2025, 6, 5))
    assert survey.read_snapshot(spark, first).count() == 4
    assert survey.read_snapshot(spark, survey.snapshot_path(scratch, dt.date(2025, 6, 5))).count() == 1


def test_import_skips_header_keeps_bad_cells_and_appends(spark, scratch):
    # Made-up CSV for the test: an impossible date, a non-boolean flag and a short line.
    source = f"{scratch}/prepared.csv"
    with open(source, "w") as handle:
        handle.write("id,answer_date,gender,country,occupation,self_employed,family_history,treatment,"
                     "days_indoors,growing_stress,change_habits,mental_health_history,mood_swings,"
                     "coping_struggles,work_interest,social_weakness,mental_health_interview,care_options\n")
        handle.write("1,2025-02-30,Female,United States,Student,Yes,true,false,1-14 days,Yes,No,Maybe,"
                     "High,true,Yes,No,Maybe,Not sure\n")
        handle.write("2,2025-01-01,Male\n")
    target = TableTarget(path=f"{scratch}/staging")
    survey.import_csv(spark, source, target)
    rows = sorted(read_table(spark, target).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].answer_date is None and rows[0].self_employed is None and rows[0].family_history is True
    assert rows[1].country is None
    survey.import_csv(spark, source, target)
    assert read_table(spark, target).count() == 4


def test_replace_and_append(spark, scratch):
    target = TableTarget(path=f"{scratch}/t")
    three = spark.range(3).toDF("x")
    replace_table(three, target)
    replace_table(spark.range(2).toDF("x"), target)
    assert read_table(spark, target).count() == 2
    docs = TableTarget(path=f"{scratch}/docs", fmt="json")
    append_table(three, docs)
    append_table(three, docs)
    assert read_table(spark, docs).count() == 6


def test_scores_fail_when_the_output_exists(spark, scratch):
    cohort = spark.createDataFrame(_rows()[:1], STAGED_SURVEY).withColumn("country", F.lit("United States"))
    df = spark.createDataFrame(_rows(), STAGED_SURVEY).where("id is null or id <> 1").unionByName(cohort)
    snapshot = survey.export_snapshot(df, scratch, dt.date(2025, 6, 5))
    out = survey.score_snapshot(spark, snapshot, f"{scratch}/scores")
    with pytest.raises(Exception):
        survey.score_snapshot(spark, snapshot, out)
    assert [r.id for r in survey.read_scores(spark, out).collect()] == [1]


def test_prepare_numbers_in_file_order_and_caps(spark, scratch):
    lines = [(40, "8/27/2014 11:29", "Yes"), (10, "2014-08-27 11:29:31", "yes"), (25, "garbage", None),
             (33, None, "No"), (12, "", "Yes")]
    schema = ", ".join(["line long"] + [f"`{c}` string" for c in (
        "Timestamp", "Gender", "Country", "Occupation", "self_employed", "family_history", "treatment",
        "Days_Indoors", "Growing_Stress", "Changes_Habits", "Mental_Health_History", "Mood_Swings",
        "Coping_Struggles", "Work_Interest", "Social_Weakness", "mental_health_interview",
        "care_options")])
    rows = [(line, ts, "Female", "United States", "Student", flag, flag, flag, "1-14 days", "Yes",
             "No", "Maybe", "High", flag, "Yes", "No", "Maybe", "Not sure") for line, ts, flag in lines]
    raw = spark.createDataFrame(rows, schema).repartition(3)
    for limit, expected in ((0, 0), (3, 3), (100, 5)):
        prepared = survey.prepare_file(spark, raw, f"{scratch}/p{limit}", limit)
        assert prepared.kept == expected
        back = read_csv(spark, prepared.path, STAGED_SURVEY, header=True).orderBy("id").collect()
        assert [r.id for r in back] == list(range(1, expected + 1))
    full = read_csv(spark, f"{scratch}/p100", STAGED_SURVEY, header=True).orderBy("id").collect()
    assert [r.treatment for r in full] == [False, True, False, False, True]
    assert [r.answer_date for r in full] == [dt.date(2014, 8, 27), None, None, None, dt.date(2014, 8, 27)]
    invalid = spark.read.option("header", "true").csv(prepared.invalid_times).collect()
    assert [(r.line, r.text) for r in invalid] == [("25", "garbage")]
    report = spark.read.option("header", "true").csv(f"{scratch}/p3.report").first()
    assert tuple(report) == ("5", "3", "2")


def test_answer_files_are_numbered_in_file_order(spark, scratch):
    # Made-up answer files for the test; one ends its lines with carriage returns.
    names = ["Timestamp", *(name for name, _ in RAW_TO_STAGED.items())]
    for number, end in ((1, "\r\n"), (2, "\n")):
        lines = [",".join(names)] + [",".join(f"{name}{number}{i}" for name in names) for i in range(3)]
        os.makedirs(f"{scratch}/raw", exist_ok=True)
        with open(f"{scratch}/raw/part{number}.csv", "w", newline="") as file:
            file.write(end.join(lines) + end)
    raw = survey.read_answer_files(spark, f"{scratch}/raw").orderBy("line").collect()
    assert [(r.line, r.Gender, r[-2]) for r in raw][:1] == [(1, "Gender10", raw[0][-2])]
    assert [r.Gender for r in raw] == ["Gender10", "Gender11", "Gender12", "Gender20", "Gender21", "Gender22"]
    assert not any("\r" in str(v) for r in raw for v in r)


def test_line_breaks_inside_text_survive(spark, scratch):
    rows = [(1, "a\rb"), (2, "a\r\nb"), (3, "a\nb"), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "id int, t string")
    write_csv(df, f"{scratch}/breaks")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch}/breaks", df.schema).collect()) == rows


def test_failed_replacement_keeps_the_old_table(spark, scratch):
    target = TableTarget(path=f"{scratch}/kept")
    replace_table(spark.range(3), target)
    failing = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing, target)
    assert read_table(spark, target).count() == 3


def test_an_interrupted_replacement_is_completed(spark, scratch):
    path = f"{scratch}/table"
    versions = [spark.range(n) for n in (1, 2, 3, 4, 5)]
    for version in versions[:2]:
        replace_table(version, TableTarget(path=path))
    assert (spark.read.parquet(path).count(), spark.read.parquet(f"{path}.previous").count()) == (2, 1)
    # As left by a crash after the old version was moved aside, and after the new one took its place.
    versions[2].write.mode("overwrite").parquet(f"{path}.previous")
    os.rename(path, f"{path}.leaving")
    finish_replacement(spark, path)
    assert (spark.read.parquet(path).count(), spark.read.parquet(f"{path}.previous").count()) == (3, 2)
    os.rename(f"{path}.previous", f"{path}.leaving")
    replace_table(versions[3], TableTarget(path=path))
    assert (spark.read.parquet(path).count(), spark.read.parquet(f"{path}.previous").count()) == (4, 3)
    assert sorted(os.listdir(scratch)) == ["table", "table.previous"]


def test_failed_and_repeated_upserts_leave_the_newest_rows(spark, scratch):
    table, shape = f"{scratch}/keyed", "k int, version int, v string"

    def content():
        return sorted(tuple(r) for r in read_keyed(spark, table, "k", "version").select("k", "version", "v").collect())

    failing = spark.range(1, 3).select(F.col("id").cast("int").alias("k"), F.lit(9).alias("version"),
                                       F.raise_error(F.lit("made to fail")).cast("string").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        upsert(table, failing, "k", "version")
    upsert(table, spark.createDataFrame([], shape), "k", "version")
    assert content() == []
    batch = spark.createDataFrame([(1, 2, "new"), (1, 1, "old"), (2, 1, "b")], shape)
    for _ in range(2):
        upsert(table, batch, "k", "version")
    upsert(table, spark.createDataFrame([(1, 1, "late"), (3, 1, "c")], shape), "k", "version")
    with pytest.raises(Exception, match="made to fail"):
        upsert(table, failing, "k", "version")
    expected = [(1, 2, "new"), (2, 1, "b"), (3, 1, "c")]
    assert content() == expected
    compact(spark, table, "k", "version")
    assert content() == expected and spark.read.parquet(table).count() == 3


def test_inferred_csv_with_missing_markers(spark, scratch):
    # Made-up raw answers for the test, with missing-value markers.
    with open(f"{scratch}/raw.csv", "w") as handle:
        handle.write("Timestamp,Gender,Age\n8/27/2014 11:29,Female,31\nNA,N/A,40\n,Male,\n")
    df = read_csv(spark, f"{scratch}/raw.csv", header=True, infer=True, na_values=["NA", "N/A"])
    assert dict(df.dtypes)["Age"] == "int"
    assert [tuple(r) for r in df.collect()] == [("8/27/2014 11:29", "Female", 31), (None, None, 40),
                                                (None, "Male", None)]


def test_daily_run_releases_compute_even_when_it_fails(spark, scratch):
    staged = spark.createDataFrame(_rows(), STAGED_SURVEY)
    released = []
    out = survey.daily_run(spark, staged, f"{scratch}/snapshots", f"{scratch}/scores",
                           dt.date(2025, 6, 5), release=lambda: released.append(1))
    assert out.endswith("2025/06/05") and released == [1]
    with pytest.raises(Exception):
        survey.daily_run(spark, staged, f"{scratch}/snapshots", f"{scratch}/scores",
                         dt.date(2025, 6, 5), release=lambda: released.append(2))
    assert released == [1, 2]
