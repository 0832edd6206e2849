"""Judge captured pages by the URL lists that held when they were fetched.

Lists change: an entry is added on one date and removed on another. The dated changes of an entry
become intervals in which it held, and every capture is joined with the intervals of its host, of
the domains above it and of the paths its URL begins with, that cover the time of its fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemap.llm.blocks import written

_URL = r"^(?i:[a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def intervals(changes: DataFrame) -> DataFrame:
    """When each entry held: list, entry, valid_from and valid_to (excluded; null while it still holds).

    ``changes`` has list, entry (a domain, or a host and the beginning of a path), listed (true when
    added, false when removed) and changed_at. A change that repeats the state before it has no
    effect; of several changes of an entry at one time, a removal holds. Rows with nulls are left out.
    """
    rows = changes.select("list", F.lower(F.rtrim(F.col("entry"), F.lit("/"))).alias("entry"), "listed", "changed_at").dropna()
    rows = rows.groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "entry").orderBy("changed_at")
    rows = rows.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return (rows.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def _keys(url: F.Column, deepest: int) -> F.Column:
    """The entries that would list a URL: its host, each domain above it, and its host with each beginning of the path.

    A beginning has at most ``deepest`` parts, as many as any entry, so the keys of a very long path stay few.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(deepest))), lambda k: F.array_join(F.concat(F.array(host), F.slice(parts, 1, k)), "/"))
    return F.when(host != "", F.array_union(domains, paths))


def judged_captures(captures: DataFrame, changes: DataFrame, capture_id: str = "page_id") -> DataFrame:
    """Tell for every capture which lists held its URL when it was fetched.

    ``captures`` has an id, url and fetched_at. Returns one row per capture: its id, url, fetched_at,
    lists (names in ascending order), entry (the longest one that applied) and blocked (whether any
    did). A capture without a host or a time is on no list; rows equal in all three columns are one
    capture. Letter case and a closing slash don't matter.
    """
    own = [F.col(capture_id).alias("capture_id"), "url", "fetched_at"]
    # a table on both sides of the join lets Spark split the rows of a host that has very many
    held = written(intervals(changes), "intervals")
    deepest = held.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    keys = captures.select(*own, F.explode_outer(_keys(F.col("url"), deepest)).alias("key"))
    active = (F.col("key") == F.col("entry")) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = keys.join(held, active, "left").groupBy("capture_id", "url", "fetched_at").agg(
        F.array_sort(F.collect_set("list")).alias("lists"), F.max(F.struct(F.length("entry").alias("n"), "entry")).alias("longest"))
    return found.select(F.col("capture_id").alias(capture_id), "url", "fetched_at", "lists", F.col("longest.entry").alias("entry"),
                        (F.size("lists") > 0).alias("blocked"))
