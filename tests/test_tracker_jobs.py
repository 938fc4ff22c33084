"""Replayed fetches, masked names and tasks removed from the tracker, against plain loops."""

from __future__ import annotations

import json
import os
import random
import re
import unicodedata

import pytest

from staffwise.operators import reconcile, replies
from staffwise.plans import ingest
from staffwise.sources.tables import SCHEMAS, read_table
from staffwise.sources.tracker import read_tracker_pages
from tests.conftest import assert_same, data_root, duck

FETCH = ["run_id", "project_key", "key_from"]


def landed_rows(seed=1):
    """Made-up pages of several runs: chains, gaps, double answers, cut-off bodies and failures."""
    rng, rows = random.Random(seed), []
    for run in (1, 2, 3, 4):
        for project in ("OPS", "WEB", "LAB"):
            for key_from in (0, 50):
                at = 0 if run == 4 else rng.choice([0, 0, 0, 2])
                for _ in range(rng.randint(1, 6)):
                    n = rng.choice([0, 1, 2, 3, 3])
                    issues = [{"key": f"{project}-{key_from + at + i}", "fields": {"project": {"key": project}, "summary": f"run {run}"}} for i in range(n)]
                    body, status = json.dumps({"issues": issues}), 200
                    if run == 4 or rng.random() < 0.1:
                        body, status = "denied", rng.choice([500, 401, None])
                    elif rng.random() < 0.1:
                        body = body[:-4]
                    rows.append((len(rows), run, project, key_from, at, 100, status, body))
                    if rng.random() < 0.2:
                        rows.append(rows[-1])
                    at += rng.choice([n, n, n, n, 1])
    return rows


def landed(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, run_id int, project_key string, key_from long, start_at int, max_results int, status_code int, body string")
    kinds = SCHEMAS["issue_pages"]
    return table.selectExpr(*(c.name if c.name in table.columns else f"cast(null as {c.dataType.simpleString()}) as {c.name}" for c in kinds.fields))


def asked(rows):
    """Follow every fetch request by request: (fetch, offset, page id or None, status)."""
    out = []
    for fetch in sorted({r[1:4] for r in rows}):
        at = 0
        while True:
            page = max((r for r in rows if r[1:4] == fetch and r[4] == at), default=None)
            out.append((fetch, at, page and page[0], page[6] if page else 200))
            try:
                n = len(json.loads(page[7])["issues"]) if page and page[6] == 200 else 0
            except ValueError:
                n = 0
            if not n:
                break
            at += n
    return out


def test_fetches_follow_their_replies(spark, small_dir, tmp_path):
    rows = landed_rows()
    want = asked(rows)
    table = landed(spark, rows)
    got = replies.replayed_fetches(table).dropDuplicates(["page_id"]).collect()
    known = {r[0] for r in rows}
    assert sorted(((r.run_id, r.project_key, r.key_from), r.start_at, r.page_id if r.page_id in known else None, r.status_code) for r in got) == sorted(want)
    assert len(want) > 30 and any(page is None for _, _, page, _ in want)

    # The whole job gives what ingesting just the pages reached gives, and logs every request.
    for folder, pages in (("all", rows), ("reached", [r for r in rows if r[0] in {page for _, _, page, _ in want}])):
        landed(spark, pages).write.parquet(str(tmp_path / folder / "issue_pages.parquet"))
        for name in ("tasks", "employees", "projects"):
            read_table(spark, small_dir, name).write.parquet(str(tmp_path / folder / f"{name}.parquet"))
    fetched = ingest.fetch_and_ingest_issues(spark, str(tmp_path / "all"))
    assert sorted(fetched.collect()) == sorted(ingest.ingest_tracker_pages(spark, str(tmp_path / "reached")).select(*fetched.columns).collect())
    store, run_dir = ingest._fresh_store(spark, str(tmp_path / "all"))
    ingest.fetch_and_ingest(spark, lambda: replies.replayed_fetches(table), store, run_dir)
    log = spark.read.parquet(os.path.join(run_dir, "page_log")).dropDuplicates(["page_id"]).collect()
    assert sorted((r.run_id, r.project_key, r.key_from, r.start_at) for r in log) == sorted((*fetch, at) for fetch, at, _, _ in want)
    assert {r.run_id for r in spark.read.parquet(os.path.join(run_dir, "runs")).where("skipped").collect()} == {4}

    # Fetching again from the result changes nothing but stamps.
    first = sorted(store.read("tasks").drop("updated_at").collect(), key=repr)
    ingest.fetch_and_ingest(spark, lambda: replies.replayed_fetches(table), store, f"{run_dir}-again")
    assert sorted(store.read("tasks").drop("updated_at").collect(), key=repr) == first


def test_live_fetch_is_ingested(spark, small_dir, tmp_path):
    issue = {"key": "OPS-1", "fields": {"project": {"key": "OPS"}, "summary": "made up"}}
    os.makedirs(tmp_path / "saved" / "OPS")
    for start, issues in ((0, [issue]), (1, [])):
        (tmp_path / "saved" / "OPS" / f"{start}.json").write_text(json.dumps({"issues": issues}))
    store, run_dir = ingest._fresh_store(spark, small_dir)
    source = lambda: read_tracker_pages(spark, ["OPS", "GONE"], 9, transport="files", path=str(tmp_path / "saved"), pause_seconds=0)
    result = ingest.fetch_and_ingest(spark, source, store, run_dir)
    assert result.tasks.where("text = 'made up\n'").count() == 1
    log = spark.read.parquet(os.path.join(run_dir, "page_log")).dropDuplicates(["page_id"]).collect()
    assert sorted((r.project_key, r.start_at, r.status_code, r.issue_count) for r in log) == [("GONE", 0, 404, None), ("OPS", 0, 200, 1), ("OPS", 1, 200, 0)]


def plain_mask(text, employees):
    """Try every name at every place."""
    text = unicodedata.normalize("NFC", text)
    listed = {}
    for name, code in employees:
        name = unicodedata.normalize("NFC", name).strip()
        if name:
            listed[name.lower()] = min(code, listed.get(name.lower(), code))
    out, at, found = "", 0, 0
    while at < len(text):
        fits = [n for n in listed if text[at : at + len(n)].lower() == n
                and not (at and re.match(r"\w", text[at - 1])) and not re.match(r"\w", text[at + len(n) :])]
        if fits:
            best = max(fits, key=len)
            out, at, found = out + listed[best], at + len(best), found + 1
        else:
            out, at = out + text[at], at + 1
    return out, found


# Made-up names: accents in both forms, overlapping and equal ones, and some that are not words.
EMPLOYEES = [("Ana Ruiz", "c1"), ("Ana Ruiz Soto", "c2"), ("Ruiz Soto", "c3"), ("José Niño", "c4"), (" ANA RUIZ ", "c0"), ("  ", "c5"), ("Li", "c6"), ("O'Neil", "c7"), ("Éa-B", "c8"), ("ß Mu", "c9")]


@pytest.mark.parametrize("span", [reconcile.SPAN, 7])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_removed_tasks(spark, folder, span, tmp_path, monkeypatch):
    monkeypatch.setattr(reconcile, "SPAN", span)
    data_dir = os.path.join(data_root(), folder)
    if folder == "made up":
        data_dir = str(tmp_path)
        landed(spark, landed_rows(5)).coalesce(1).write.parquet(f"{data_dir}/pages")
        os.symlink(next((tmp_path / "pages").glob("*.parquet")), tmp_path / "issue_pages.parquet")
        keys = [(f"sha2('{p}', 256)", n) for p in ("OPS", "WEB", "LAB", "NEW") for n in range(0, 80)]
        rows = [f"({i}, concat({code}, '-{n}'), {code})" for i, (code, n) in enumerate(keys)] + ["(900, 'no number', sha2('OPS', 256))", "(901, 'x-1', null)"]
        made = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(task_id, task_key, project_code)")
        made.coalesce(1).write.parquet(f"{data_dir}/stored")
        os.symlink(next((tmp_path / "stored").glob("*.parquet")), tmp_path / "tasks.parquet")
    got = ingest.reconcile_tasks_with_tracker(spark, data_dir)
    assert_same(got, duck(data_dir), reconcile.RECONCILED_TASKS_SQL)
    if folder == "made up":
        assert {r.state for r in got.collect()} == {"gone", "listed", "unknown"}
