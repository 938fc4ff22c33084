"""Boundary cases of the column rules and operators, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from staffwise.functions import columns as C
from staffwise.operators import matching, profiles

TS = dt.datetime


def test_changed_at_rule(spark):
    raw = ["2024-03-05T10:15:30.123+0100", "junk", None, "", "2024-02-30T10:00:00", "2024-03-05", "null"]
    got = [r.x for r in spark.createDataFrame([(v,) for v in raw], "v string").select(
        C.parse_changed_at("v").alias("x")).collect()]
    assert got == [TS(2024, 3, 5, 10, 15, 30), C.BAD_DATE, C.MISSING_DATE, C.MISSING_DATE, C.BAD_DATE,
                   C.BAD_DATE, C.BAD_DATE]


def test_names_codes_and_keys(spark):
    df = spark.createDataFrame([("Ruiz, Ana",), ("Ana Ruiz",), ("Ruiz, Ana, Jr",), (" Ruiz , Ana ",)], "n string")
    codes = {r.c for r in df.select(C.code_of(C.normalise_name("n")).alias("c")).collect()}
    assert codes == {hashlib.sha256("Ana Ruiz".encode()).hexdigest()}
    assert next(iter(codes)).startswith("2e4e636a6f70")
    ops = hashlib.sha256(b"OPS").hexdigest()
    k = spark.createDataFrame([("OPS-7", "OPS")], "k string, p string").select(
        C.mask_key("k", "p", C.code_of("p")).alias("key")).first().key
    assert k == f"{ops}-7" and k.startswith("bce6162200c9")
    shown = spark.createDataFrame([(k, "OPS"), (k, None)], "k string, p string").select(
        C.display_key("k", "p").alias("d")).collect()
    assert [r.d for r in shown] == ["OPS-7", None]


def test_whole_days_and_active_cutoff(spark):
    df = spark.createDataFrame([(TS(2001, 8, 13, 10, 0, 0),)], "t timestamp_ntz")
    assert df.select(C.whole_days_between("t", C.midnight("2001-08-15")).alias("d")).first().d == 1
    cutoff = profiles.active_cutoff("2001-08-15")
    assert cutoff == TS(2001, 6, 16)
    emps = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "employee_id long, employee_code string")
    span = spark.createDataFrame([("a", TS(2001, 6, 16)), ("b", TS(2001, 6, 16, 0, 0, 1))],
                                 "employee_code string, last_at timestamp_ntz")
    flags = {r.employee_id: r.is_active for r in profiles.employee_active_flags(emps, span, "2001-08-15").collect()}
    assert flags == {1: False, 2: True, 3: False}


def test_levels_golden_cases(spark):
    hours = spark.createDataFrame([("e", "a", 10.0), ("e", "b", 20.0), ("e", "c", 30.0), ("f", "a", 5.0)],
                                  "employee_code string, skill string, hours double")
    tenure = spark.createDataFrame([("e", 0.5), ("f", 1.0)], "employee_code string, tenure double")
    got = {(r.employee_code, r.skill): r.level for r in profiles.employee_skill_levels(hours, tenure).collect()}
    assert got == pytest.approx({("e", "a"): 2.35, ("e", "b"): 5.5, ("e", "c"): 8.65, ("f", "a"): 6.85})


def _skills(*pairs):
    return [(s, h, None) for s, h in pairs]


def test_skill_match_and_requirements(spark):
    schema = ("task_key string, skills array<struct<skill:string,hours:double,updated_at:timestamp_ntz>>")
    tasks = spark.createDataFrame([("t", _skills(("a", 3.9)))], schema)
    emps = spark.createDataFrame(
        [("e1", _skills(("a", 3.1)), True), ("e2", _skills(("a", 2.9)), True), ("e3", _skills(("b", 9.0)), True),
         ("e4", _skills(("a", 9.0)), None), ("e5", [("a", None, None), ("a", 3.5, None)], True)],
        "employee_code string, skills array<struct<skill:string,level:double,updated_at:timestamp_ntz>>, is_active boolean")
    got = {r.employee_code for r in matching.eligible_pairs_for_tasks(tasks, emps).collect()}
    assert got == {"e1", "e5"}
    pair = spark.createDataFrame([(_skills(("a", 1.0), ("b", 1.0)), _skills(("b", 1.0), ("c", 1.0), ("d", 1.0))),
                                  ([], _skills(("a", 1.0)))],
                                 "t array<struct<skill:string,hours:double,updated_at:timestamp_ntz>>, "
                                 "e array<struct<skill:string,hours:double,updated_at:timestamp_ntz>>")
    assert [r.m for r in pair.select(C.skill_match("t", "e").alias("m")).collect()] == [0.5, 0.0]


def test_greedy_cap_is_not_a_running_sum(spark):
    rows = [("t1", "e", 1, 0.0, 100_000_000, "2001-05", TS(2001, 5, 1)),
            ("t2", "e", 1, 0.0, 80_000_000, "2001-05", TS(2001, 5, 2)),
            ("t3", "e", 1, 0.0, 60_000_000, "2001-05", TS(2001, 5, 3)),
            ("t4", "e", 1, 0.0, 1_000_000, "2001-05", TS(2001, 5, 4)),
            ("t5", "e", 1, 0.0, 1_000_000, "2001-06", TS(2001, 6, 1))]
    df = spark.createDataFrame(rows, "task_key string, employee_code string, rank int, score double, "
                                     "load_micro long, month string, changed_at timestamp_ntz")
    got = {r.task_key: r.accepted for r in matching.allocate_capacity(df).collect()}
    assert got == {"t1": True, "t2": False, "t3": True, "t4": False, "t5": True}
