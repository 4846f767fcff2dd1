"""Jobs whose result is not fixed by a formula: checked by their promises."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.analytics import salary_change_scores
from tidemark.plans import hr


def _assert_valid_history(h):
    assert h.groupBy("emp_id").agg(F.count_if(F.col("end_date").isNull()).alias("n")).where("n > 1").count() == 0
    assert h.where(F.col("is_current") != F.col("end_date").isNull()).count() == 0
    assert h.where(F.col("end_date") <= F.col("start_date")).count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, "emp_id").where(
        (F.col("a.start_date") < F.col("b.start_date"))
        & (F.col("a.end_date").isNull() | (F.col("a.end_date") > F.col("b.start_date")))
    )
    assert overlaps.count() == 0


def test_history_continuation_is_a_valid_history(spark, sf001):
    h = hr.history_continuation(spark, sf001)
    _assert_valid_history(h)
    # It keeps everything the synced and continued history holds after the first extract.
    after = hr.history_after_cutover(spark, sf001)
    first = after.agg(F.min("start_date")).first()[0]
    later = h.where(F.col("start_date") > first).select("emp_id", "start_date")
    assert later.exceptAll(after.where(F.col("start_date") > first).select("emp_id", "start_date")).count() == 0


def test_history_after_cutover_is_a_valid_history(spark, sf001):
    _assert_valid_history(hr.history_after_cutover(spark, sf001))


def test_salary_change_scoring_flags_a_planted_outlier(spark):
    # Made-up salary histories: ten employees get a 3% raise, one a hundredfold jump.
    t0, t1 = datetime(2024, 1, 1), datetime(2024, 6, 1)
    rows = []
    for emp in range(10):
        rows += [(emp, 1000 * (emp + 50), 7, t0, t1), (emp, int(1000 * (emp + 50) * (1.03 + emp * 0.001)), 7, t1, None)]
    rows += [(99, 50000, 7, t0, t1), (99, 5000000, 7, t1, None)]
    h = spark.createDataFrame(rows, "emp_id bigint, salary int, dept_id bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    scored = {r.emp_id: r for r in salary_change_scores(h, ["emp_id"], "salary", "dept_id").collect()}
    assert len(scored) == 11
    assert scored[99].flagged
    assert not any(scored[e].flagged for e in range(10))
    assert math.isclose(scored[99].pct_change, 99.0)


def test_salary_change_scoring_flags_an_outlier_among_equal_raises_without_department(spark):
    # Made-up salary histories: nobody has a department, ten employees get the same raise, one a hundredfold jump.
    t0, t1 = datetime(2024, 1, 1), datetime(2024, 6, 1)
    raises = [(emp, 1000, 1050) for emp in range(10)] + [(99, 1000, 100000)]
    rows = [row for emp, old, new in raises for row in ((emp, old, None, t0, t1), (emp, new, None, t1, None))]
    h = spark.createDataFrame(rows, "emp_id bigint, salary int, dept_id bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    scored = salary_change_scores(h, ["emp_id"], "salary", "dept_id").collect()
    assert len(scored) == 11
    assert [r.emp_id for r in scored if r.flagged] == [99]


def test_approx_changed_keys_within_five_percent(spark, sf001):
    got = {r.month: r for r in hr.approx_changed_keys(spark, sf001).collect()}
    log = hr.clean_log(spark, sf001)
    exact = log.groupBy(F.trunc("_commit_timestamp", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("emp_id").alias("keys")
    )
    for r in exact.collect():
        assert got[r.month].rows == r.rows
        assert abs(got[r.month].keys - r.keys) <= 0.05 * r.keys


def test_approx_salary_quantiles_rank_within_one_percent(spark, sf001):
    cur = hr.incremental_sync(spark, sf001)
    by_dept = {}
    for r in cur.where(F.col("salary").isNotNull()).select("dept_id", "salary").collect():
        by_dept.setdefault(r.dept_id, []).append(r.salary)
    for r in hr.approx_salary_quantiles(spark, sf001).collect():
        values = sorted(by_dept[r.dept_id])
        n = len(values)
        assert r.employees == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the quantile must be a salary of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
