"""What a tracker answers to a fetch, replayed from pages that were landed earlier.

A fetch asks for one page after another: each reply's number of issues gives the
offset of the next request, and the fetch ends at the first reply that is unusable
or has no issues.  Which landed pages such a chain reaches is decided from their
offsets and issue counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.pages import FETCH_KEY, classify_rows

NO_MORE_ISSUES = '{"issues": []}'


def _follow(replies: Column) -> Column:
    """Walk through ``start_at, page_id, issues``, sorted by offset; gives the pages reached and the offset asked for last."""
    begin = F.struct(F.lit(0).cast("long").alias("next"), F.lit(True).alias("going"), F.array().cast("array<bigint>").alias("pages"))

    def step(state: Column, reply: Column) -> Column:
        onward = F.struct(
            (state["next"] + reply["issues"]).alias("next"),
            (reply["issues"] > 0).alias("going"),
            F.concat(state["pages"], F.array(reply["page_id"])).alias("pages"),
        )
        return F.when(state["going"] & (reply["start_at"] == state["next"]), onward).otherwise(state)

    return F.aggregate(replies, begin, step)


def replayed_fetches(landed: DataFrame) -> DataFrame:
    """The replies that every fetch of ``landed`` gets if it is made again, in the same columns.

    A request is answered by the landed page of its fetch and offset, the highest
    ``page_id`` if there are several, and by a page without issues if there is none.
    Repeated rows of a page stay repeated.
    """
    issues = F.coalesce("issue_count", F.lit(0).cast("long"))
    answers = classify_rows(landed).groupBy(*FETCH_KEY, "start_at").agg(F.max(F.struct("page_id", issues.alias("issues"))).alias("r"))
    reply = F.struct(F.col("start_at").cast("long").alias("start_at"), "r.page_id", "r.issues")
    walks = answers.groupBy(*FETCH_KEY).agg(_follow(F.array_sort(F.collect_list(reply))).alias("walk"))
    reached = landed.join(walks.select(F.explode("walk.pages").alias("page_id")), "page_id", "left_semi")
    ends = {
        "page_id": F.xxhash64(*FETCH_KEY, "walk.next").bitwiseAND(F.lit(2**63 - 1)),
        "start_at": F.col("walk.next").cast("int"),
        "status_code": F.lit(200),
        "body": F.lit(NO_MORE_ISSUES),
    } | {c: F.col(c) for c in FETCH_KEY}
    kinds = {f.name: f.dataType for f in landed.schema.fields}
    last = walks.where("walk.going").select(*(ends.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in landed.columns))
    return reached.select(*landed.columns).unionByName(last)
