"""Properties: the streamed greedy allocation equals a plain loop on random inputs,
and relational results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffwise.operators import matching
from staffwise.plans import ingest as I
from staffwise.plans import workforce as W

CAP = matching.MONTHLY_CAP_HOURS * matching.MICRO

candidate = st.tuples(
    st.sampled_from(["e1", "e2", "e3"]),
    st.sampled_from(["2025-01", "2025-02"]),
    st.integers(min_value=0, max_value=60),
    st.integers(min_value=1, max_value=3),
    st.integers(min_value=0, max_value=90 * matching.MICRO),
)


def _reference(rows):
    used, out = {}, {}
    for key, emp, month, day, rank, load in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0], r[4])):
        total = used.get((emp, month), 0)
        ok = total + load <= CAP
        if ok:
            used[(emp, month)] = total + load
        out[(key, emp)] = ok
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(candidate, min_size=1, max_size=40))
def test_greedy_allocation_matches_a_plain_loop(spark, cands):
    rows = [(f"t{i:03d}", emp, month, day, rank, load) for i, (emp, month, day, rank, load) in enumerate(cands)]
    df = spark.createDataFrame(
        [(k, e, r, 0.5, load, m, dt.datetime(2025, 1, 1) + dt.timedelta(days=day)) for k, e, m, day, r, load in rows],
        "task_key string, employee_code string, rank int, score double, load_micro long, month string, "
        "changed_at timestamp_ntz",
    ).repartition(3)
    got = {(r.task_key, r.employee_code): r.accepted for r in matching.allocate_capacity(df).collect()}
    assert got == _reference(rows)
    ledger = matching.capacity_ledger(matching.allocate_capacity(df)).collect()
    assert all(r.allocated_hours <= matching.MONTHLY_CAP_HOURS for r in ledger)


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    jobs = [W.employee_skill_levels, W.top_candidates_by_match, W.allocate_by_skill_match, I.latest_issue_state]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [sorted(map(tuple, job(spark, sf_dir).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["7"]
