"""URL filtering by the lists that were in force when a page was fetched.

A list is kept as dated entries: on a date a domain is put on a list or taken
off it. Consecutive entries of a domain become validity intervals, and an as-of
join gives every capture the entries active at its own fetch time, so judging
an old crawl again doesn't use what became known later. An entry covers the
domain and its subdomains; the entry of a longer domain overrules that of a
shorter one on the same list, which makes exceptions possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot;
    null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@\\]*@)?(\[[^\]]*\]|[^/?#:\\]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, listed, since, until) from (list, domain, listed, since).

    An entry holds until the next one of the same list and domain, the last
    one for good (until is null). Of entries with one date, one that lists the
    domain wins. Entries with a null field are left out."""
    dated = entries.select("list", F.lower("domain").alias("domain"), "listed", "since").dropna()
    once = dated.groupBy("list", "domain", "since").agg(F.max("listed").alias("listed"))
    later = F.lead("since").over(Window.partitionBy("list", "domain").orderBy("since"))
    return once.withColumn("until", later)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, fetched_at, host, lists, blocked) of every capture (page_id,
    url, fetched_at).

    `lists` names, in order, the lists that held the host at the fetch time. A
    capture without a host or a fetch time is on no list. Repeated captures
    are reported once."""
    told = captures.select("page_id", "fetched_at", host_of("url").alias("host")).distinct()
    asked = told.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("*", F.explode(domains_of(F.col("host"))).alias("domain"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = asked.join(list_intervals(entries), "domain").where(active)
    closest = found.groupBy("page_id", "fetched_at", "host", "list").agg(F.max_by("listed", F.length("domain")).alias("listed"))
    listed = closest.where("listed").groupBy("page_id", "fetched_at", "host").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    listed = listed.withColumnsRenamed({"page_id": "p", "fetched_at": "f", "host": "h"})
    same = F.col("page_id").eqNullSafe(F.col("p")) & F.col("fetched_at").eqNullSafe(F.col("f")) & F.col("host").eqNullSafe(F.col("h"))
    lists = F.coalesce("lists", F.expr("array()").cast("array<string>"))
    return told.join(listed, same, "left").select("page_id", "fetched_at", "host", lists.alias("lists"), F.col("lists").isNotNull().alias("blocked"))
