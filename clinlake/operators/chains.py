"""Follow each search's chain of pages by its next links, as Spark joins.

A chain is a linked list: a page's ``next`` link names the URL whose
answer is the following page.  Ranking every page of every chain uses
pointer doubling: level ``k`` maps a page to the page ``2**k`` hops ahead,
built by joining level ``k-1`` with itself; positions are then expanded from
each chain's first page one bit at a time.  That is O(log L) joins for
chains of length L, with no per-chain loop and no group collected into one
task.  A chain that loops back ends at its first repeated page.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bundle as B
from clinlake.operators.bundles import PAGE

SLICE = ("resource", "run_id", "slice_id")


def page_nodes(parsed: DataFrame) -> DataFrame:
    """One row per distinct page (copies merged, smallest page_id kept) with its links."""
    meta = parsed.select(
        *SLICE, "page_number", "page_id",
        (~B.is_bundle(F.col(PAGE))).alias("error"),
        F.when(B.is_bundle(F.col(PAGE)), B.entry_count(F.col(PAGE))).alias("entries"),
        B.self_link(F.col(PAGE)).alias("self_url"),
        B.next_link(F.col(PAGE)).alias("next_url"),
    )
    return (meta.groupBy(*SLICE, "page_number")
            .agg(F.min_by(F.struct("page_id", "error", "entries", "self_url", "next_url"), "page_id").alias("p"))
            .select(*SLICE, "page_number", "p.*"))


def successors(nodes: DataFrame) -> DataFrame:
    """``(page_id, to)``: the page answering each valid page's next URL in the same slice."""
    answers = (nodes.where(F.col("self_url").isNotNull())
               .groupBy(*SLICE, "self_url").agg(F.min("page_id").alias("to")))
    asks = nodes.where(~F.col("error") & F.col("next_url").isNotNull()).select(*SLICE, "page_id", "next_url")
    cond = [asks[c] == answers[c] for c in SLICE] + [asks["next_url"] == answers["self_url"]]
    return asks.join(answers, cond, "inner").select(asks["page_id"], "to")


def _cut(df: DataFrame) -> DataFrame:
    """Materialise to the session's checkpoint folder so iterative plans stay short."""
    return df.checkpoint(eager=True)


def rank_chains(nodes: DataFrame, first_page: int = 1) -> DataFrame:
    """Position along its chain of every page reached from a chain's first page."""
    longest = nodes.groupBy(*SLICE).count().agg(F.max("count")).first()[0] or 0
    max_level = max(0, math.ceil(math.log2(longest))) if longest > 1 else 0
    levels = [_cut(successors(nodes))]
    for _ in range(max_level):
        prev = levels[-1]
        a, b = prev.alias("a"), prev.alias("b")
        nxt = _cut(a.join(b, F.col("a.to") == F.col("b.page_id")).select(F.col("a.page_id"), F.col("b.to")))
        if nxt.isEmpty():
            break
        levels.append(nxt)
    reached = _cut(nodes.where(F.col("page_number") == first_page)
                   .select(F.col("page_id").alias("at"), F.lit(1).cast("bigint").alias("position")))
    for k in range(len(levels) - 1, -1, -1):
        hop = levels[k]
        ahead = (reached.join(hop, reached["at"] == hop["page_id"])
                 .select(F.col("to").alias("at"), (F.col("position") + F.lit(2 ** k)).alias("position")))
        reached = _cut(reached.unionByName(ahead))
    first_visit = reached.groupBy("at").agg(F.min("position").alias("position"))
    return (nodes.join(first_visit, nodes["page_id"] == first_visit["at"])
            .select(*SLICE, "position", "page_id", "entries", "error"))
