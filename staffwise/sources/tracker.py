"""Read issue pages straight from an issue tracker's search API as a Spark data source.

Each project is one input partition, fetched by one task: pages are asked
for with ``startAt``/``maxResults`` and the offset advances by the number
of issues actually received (servers may cap the page size).  A project's
fetch ends at a page without issues, or stops at its first failed request
(non-200 status or transport error), keeping what it already has.  Every
request becomes one row in the landed-page schema, so the rest of ingest
treats fetched and landed pages alike.

The transport is pluggable: ``http`` calls ``<url>/rest/api/3/search`` with
basic authentication; ``files`` reads saved pages
``<path>/<project>/<startAt>.json`` (a missing file answers 404), which
is how pages saved earlier are replayed and how the source is tested
without a server.

    spark.dataSource.register(TrackerPagesSource)
    spark.read.format("tracker_pages").option("projects", "OPS,WEB") \\
        .option("transport", "http").option("url", ...).option("user", ...) \\
        .option("token", ...).option("run_id", "5").load()
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 100
PAUSE_SECONDS = 2.0

_SCHEMA = (
    "page_id bigint, run_id int, project_key string, key_from bigint, start_at int, max_results int, "
    "requested_at timestamp_ntz, landed_at timestamp_ntz, status_code int, error string, body string"
)


class FileTransport:
    """Saved pages: ``<root>/<project>/<start_at>.json``; a missing page answers 404."""

    def __init__(self, root: str):
        self.root = root

    def fetch(self, project: str, start_at: int, max_results: int) -> tuple[int, str]:
        path = os.path.join(self.root, project, f"{start_at}.json")
        if not os.path.exists(path):
            return 404, "not found"
        with open(path, encoding="utf-8") as handle:
            return 200, handle.read()


class HttpTransport:
    """The tracker's search endpoint with basic authentication."""

    def __init__(self, url: str, user: str, token: str, timeout: float = 60.0):
        self.url = url.rstrip("/")
        self.auth = base64.b64encode(f"{user}:{token}".encode()).decode()
        self.timeout = timeout

    def fetch(self, project: str, start_at: int, max_results: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({"jql": f"project={project}", "startAt": start_at, "maxResults": max_results})
        request = urllib.request.Request(f"{self.url}/rest/api/3/search?{query}",
                                         headers={"Authorization": f"Basic {self.auth}", "Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as failure:
            return failure.code, failure.read().decode("utf-8", errors="replace")


def page_id(run_id: int, project: str, start_at: int) -> int:
    """A stable 63-bit id for one request of one run."""
    digest = hashlib.blake2b(f"{run_id}|{project}|{start_at}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_project(transport, run_id: int, project: str, page_size: int = PAGE_SIZE, pause: float = 0.0):
    """Rows of one project's fetch, in request order."""
    start = 0
    while True:
        requested = _now()
        status, body, error = None, None, None
        try:
            status, body = transport.fetch(project, start, page_size)
        except Exception as failure:  # a transport error is data: it is recorded and ends the fetch
            error = f"{type(failure).__name__}: {failure}"
        yield (page_id(run_id, project, start), run_id, project, 0, start, page_size, requested, _now(), status, error, body)
        if status != 200:
            return
        try:
            issues = json.loads(body).get("issues")
        except (ValueError, AttributeError):
            return
        if not isinstance(issues, list) or not issues:
            return
        start += len(issues)
        if pause:
            time.sleep(pause)


class _Project(InputPartition):
    def __init__(self, project: str):
        self.project = project


class TrackerPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.projects = [p.strip() for p in options.get("projects", "").split(",") if p.strip()]
        if not self.projects:
            raise ValueError("option 'projects' names no project")

    def partitions(self):
        return [_Project(p) for p in self.projects]

    def _transport(self):
        kind = self.options.get("transport", "http")
        if kind == "files":
            return FileTransport(self.options["path"])
        if kind == "http":
            return HttpTransport(self.options["url"], self.options.get("user", ""), self.options.get("token", ""))
        raise ValueError(f"unknown transport {kind}")

    def read(self, partition: _Project):
        yield from fetch_project(
            self._transport(),
            int(self.options.get("run_id", "1")),
            partition.project,
            int(self.options.get("page_size", str(PAGE_SIZE))),
            float(self.options.get("pause_seconds", str(PAUSE_SECONDS))),
        )


class TrackerPagesSource(DataSource):
    """``spark.read.format("tracker_pages")``: one row per page request, in the landed-page schema."""

    @classmethod
    def name(cls) -> str:
        return "tracker_pages"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return TrackerPagesReader(self.options)


def read_tracker_pages(spark, projects: list[str], run_id: int, **options):
    """Fetch pages for ``projects`` as a DataFrame (see the module notes for options)."""
    spark.dataSource.register(TrackerPagesSource)
    reader = spark.read.format("tracker_pages").option("projects", ",".join(projects)).option("run_id", str(run_id))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
