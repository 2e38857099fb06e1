"""Dated URL lists: was a page's domain listed when the page was fetched?

A list's history is a series of dated entries that add a domain to a category or take it out. They
become validity intervals, and each capture is checked against the intervals open at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def url_host(url: Column) -> Column:
    """The lower-cased host of a URL without user name, port or final dot; '' if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)), F.lit("."))


def parent_domains(host: Column) -> Column:
    """The host and every domain above it: a.example.com, example.com, com."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``since`` and ``until`` (exclusive; NULL if still listed).

    ``entries`` has ``domain``, ``category``, ``listed`` (true adds, false removes) and
    ``changed_at``. Repeated entries change nothing; of entries with the same time, a removal wins.
    Entries with a NULL are ignored.
    """
    changes = (entries.where("domain IS NOT NULL AND category IS NOT NULL AND listed IS NOT NULL AND changed_at IS NOT NULL")
               .groupBy(F.lower("domain").alias("domain"), "category", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed").over(history)).where(F.col("listed") != F.coalesce("before", F.lit(False)))
    return (turns.withColumn("until", F.lead("changed_at").over(history)).where("listed")
            .select("domain", "category", F.col("changed_at").alias("since"), "until"))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id`` and ``categories``: the lists that held a capture's domain at its fetch time.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``. A listed domain covers the domains
    below it. Every capture has a row; ``categories`` is sorted, and empty for unlisted captures and
    those without a URL, host or time. Rows that share a ``capture_id`` are put together.

    The join meets one row per domain, with all its intervals, so that a capture gives a row for each
    of its parent domains however long their histories are, and captures of a busy domain can be
    split between tasks.
    """
    histories = validity_intervals(entries).groupBy("domain").agg(
        F.collect_list(F.struct("category", "since", "until")).alias("intervals"))
    rows = captures.select("capture_id", "fetched_at", F.explode(parent_domains(url_host(F.col("url")))).alias("domain"))
    open_now = F.filter("intervals", lambda x: (x["since"] <= F.col("fetched_at"))
                        & (x["until"].isNull() | (F.col("fetched_at") < x["until"])))
    found = rows.join(histories, "domain", "left").select(
        "capture_id", F.transform(F.coalesce(open_now, F.array()), lambda x: x["category"]).alias("found"))
    return found.groupBy("capture_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("categories"))
