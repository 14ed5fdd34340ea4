import datetime as dt

import pytest

from rivulet.plans import loans, students
from rivulet.sources.incremental import capture_run
from tests.compare import rows_of

CASES = [(loans, "loan_application_decisions"), (loans, "loan_listener_decisions"),
         (loans, "loan_term_rollup"), (students, "student_change_capture"),
         (students, "student_search_index_upsert")]


def test_qa_sample_share_and_repeatability(spark, medium):
    first = dict(rows_of(loans.loan_qa_sample(spark, medium)))
    again = dict(rows_of(loans.loan_qa_sample(spark, medium)))
    assert first == again
    share = sum(first.values()) / len(first)
    assert abs(share - 0.24) <= 0.04
    # a rule of seq alone: a large synthetic range lands within a point of 24 percent
    big = spark.range(0, 200_000).withColumnRenamed("id", "seq")
    chosen = big.where(loans.review_draw() > loans.REVIEW_ABOVE).count() / 200_000
    assert abs(chosen - 0.24) <= 0.01


def test_incremental_runs_cover_the_table(spark, medium, tmp_path):
    from rivulet.sources.tables import read_table
    src = read_table(spark, medium, "students")
    folder = str(tmp_path / "capture")
    marks = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (5, 9, 12)]
    for high in marks:
        out = capture_run(spark, src, "ts", folder, high, students.keyed_and_masked,
                          initial=students.DEFAULT_LAST)
    got = sorted(r.key for r in out.collect())
    want = sorted(r[0] for r in rows_of(students.student_change_capture(spark, medium)))
    assert got == want
    assert {r.ssn for r in out.collect()} <= {students.MASKED_SSN}
