"""Page sequences that many browsing sessions follow, on the way to the cart and the purchase."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import one_per_key
from kpiforge.operators.joins import broadcast_if_small
from kpiforge.session import checkpoint_root
from kpiforge.sources.tables import read_table

# A path is frequent if one session in so many follows it.
ONE_IN = 100


def frequent_paths(clicks: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """All paths of two or more pages that enough sessions follow, with any clicks in between.

    ``clicks`` has session_id, sequence_number, id and page, one row per id. Returns path, pages (its length),
    sessions and support, their share of all sessions. Pages that too few sessions visit can't be on such a
    path and are left out before sessions are put together; what remains of a session stands in one row.
    """
    checkpoint_root(clicks.sparkSession)
    clicks = clicks.checkpoint()
    total = clicks.select("session_id").distinct().count()
    least = -(-total // one_in)
    pages = clicks.select("page", "session_id").distinct().groupBy("page").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("page")
    ordered = F.array_sort(F.collect_list(F.struct("sequence_number", "id", "page")))
    sessions = clicks.join(broadcast_if_small(pages), "page", "left_semi").groupBy("session_id").agg(ordered.alias("clicks"))
    sequences = sessions.filter("size(clicks) > 1").select(F.transform("clicks", lambda c: F.array(c["page"])).alias("sequence")).checkpoint()
    n = sequences.count()
    if n < max(least, 1):
        return clicks.sparkSession.createDataFrame([], "path array<string>, pages int, sessions long, support double")
    # Half a session less, so that rounding can't ask for one more.
    found = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=1_000_000, sequenceCol="sequence").findFrequentSequentialPatterns(sequences)
    return found.filter("size(sequence) > 1").select(
        F.flatten("sequence").alias("path"), F.size("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("support")
    )


def frequent_click_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Page sequences that at least one percent of sessions follow. Query strings don't count."""
    events = one_per_key(read_table(spark, folder, "site_events", "id", "session_id", "sequence_number", "uri"), "id").filter("uri IS NOT NULL")
    return frequent_paths(events.select("session_id", "sequence_number", "id", F.split("uri", r"\?", 2)[0].alias("page")))


# Pairs of pages only; longer paths have no bound on their length.
CLICK_PAIRS_SQL = """
WITH c AS (SELECT session_id, split_part(uri, '?', 1) AS page, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number, id) AS n
           FROM (SELECT DISTINCT id, session_id, sequence_number, uri FROM site_events WHERE uri IS NOT NULL)),
t AS (SELECT count(DISTINCT session_id) AS total FROM c)
SELECT [a.page, b.page] AS path, 2 AS pages, count(DISTINCT a.session_id) AS sessions, count(DISTINCT a.session_id) / any_value(total) AS support
FROM c a JOIN c b ON a.session_id = b.session_id AND a.n < b.n, t
GROUP BY a.page, b.page HAVING count(DISTINCT a.session_id) >= ceil(any_value(total) / 100.0)
"""
