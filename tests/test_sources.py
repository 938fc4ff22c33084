"""Sources: the tracker data source over saved pages, and hand labels from CSV."""

from __future__ import annotations

import json
import os

import pytest

from staffwise.operators import pages
from staffwise.sources.labels import read_labels_csv
from staffwise.sources.tracker import read_tracker_pages


def _save(root, project, start, issues, total):
    folder = os.path.join(root, project)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{start}.json"), "w", encoding="utf-8") as handle:
        json.dump({"startAt": start, "maxResults": 100, "total": total, "issues": issues}, handle)


def _issue(key):
    # Made-up issue for the test.
    return {"id": key, "key": key, "fields": {"summary": f"work on {key}", "timespent": 60}}


def test_tracker_source_pages_by_rows_received(spark, tmp_path):
    root = str(tmp_path / "pages")
    # OPS answers 50 rows per page although 100 are asked for; the offset follows what arrives.
    _save(root, "OPS", 0, [_issue(f"OPS-{i}") for i in range(50)], 70)
    _save(root, "OPS", 50, [_issue(f"OPS-{i}") for i in range(50, 70)], 70)
    _save(root, "OPS", 70, [], 70)
    # WEB's second page is missing (404): the fetch stops there and keeps its first page.
    _save(root, "WEB", 0, [_issue("WEB-1")], 2)
    df = read_tracker_pages(spark, ["OPS", "WEB"], 7, transport="files", path=root, pause_seconds=0)
    rows = sorted(df.collect(), key=lambda r: (r.project_key, r.start_at))
    assert [(r.project_key, r.start_at, r.status_code) for r in rows] == [
        ("OPS", 0, 200), ("OPS", 50, 200), ("OPS", 70, 200), ("WEB", 0, 200), ("WEB", 1, 404)]
    assert all(r.run_id == 7 for r in rows) and len({r.page_id for r in rows}) == 5
    health = {(r.project_key): (r.pages, r.issue_records, r.failed) for r in pages.fetch_health(pages.classify_pages(df)).collect()}
    assert health == {"OPS": (3, 70, False), "WEB": (2, 1, True)}


def test_labels_from_csv(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("task_key,skills\nk1,SQL|ETL|\nk2,\nk3, SQL \n", encoding="utf-8")
    got = {r.task_key: list(r.labels) for r in read_labels_csv(spark, str(path)).collect()}
    assert got == {"k1": ["SQL", "ETL"], "k2": [], "k3": [" SQL "]}
    empty = tmp_path / "empty.csv"
    empty.write_text("task_key,skills\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_labels_csv(spark, str(empty))
    with pytest.raises(FileNotFoundError):
        read_labels_csv(spark, str(tmp_path / "absent.csv"))
