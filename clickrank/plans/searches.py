"""What visitors search the shop for, and whether a search leads them to an item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.access_log import GET
from clickrank.functions.numbers import floor_div
from clickrank.plans.pages import valid_requests
from clickrank.plans.sql_parts import ACCESS_LOG_PARSED

SEARCH, ITEM = "/search?", "/item/"
LONGEST_SEARCH_S = 30 * 60
SECONDS_PER_HOUR = 3_600
UNREADABLE = "\ufffd"


def search_term(url: Column) -> Column:
    """The decoded, lower-case value of a search address's first parameter ``q``.

    Null for other addresses, an empty term, and one whose percent codes aren't UTF-8.
    """
    query = F.get(F.split(F.substring(url, len(SEARCH) + 1, 2**31 - 1), "#", 2), F.lit(0))
    raw = F.substring(F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("q=")), F.lit(0)), 3, 2**31 - 1)
    decoded = F.try_url_decode(raw)
    # Bytes that aren't UTF-8 decode to a sign that nobody searches for.
    readable = ~F.contains(decoded, F.lit(UNREADABLE))
    return F.when(url.startswith(SEARCH) & readable, F.nullif(F.trim(F.lower(decoded)), F.lit("")))


def search_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term, how often it was searched for and how often an item page came next: (term, searches, found, found_rate).

    An item page counts if it is the address's next search or item page, at most
    30 minutes later.  Requests are ordered within each hour of an address, and
    an hour's last is then held against the first of the next.
    """
    at = F.unix_seconds("ts")
    steps = (
        valid_requests(spark, data_dir)
        .where((F.col("method") == GET) & (F.col("url").startswith(SEARCH) | F.col("url").startswith(ITEM)))
        .select("ip", floor_div(at, SECONDS_PER_HOUR).alias("hour"), F.struct(at.alias("at"), "source_file", "line_no", search_term(F.col("url")).alias("term"), F.col("url").startswith(ITEM).alias("is_item")).alias("step"))
        .where("step.is_item OR step.term IS NOT NULL")
    )
    within = steps.selectExpr("step", "lead(step) OVER (PARTITION BY ip, hour ORDER BY step) AS following", "1 AS searches")
    between = (
        steps.groupBy("ip", "hour")
        .agg(F.min("step").alias("first"), F.max("step").alias("step"))
        .selectExpr("step", "lead(first) OVER (PARTITION BY ip ORDER BY hour) AS following", "0 AS searches")
    )
    found = F.expr(f"following.is_item AND following.at - step.at <= {LONGEST_SEARCH_S}")
    return (
        within.unionByName(between)
        .where("step.term IS NOT NULL")
        .groupBy(F.col("step.term").alias("term"))
        .agg(F.sum("searches").alias("searches"), F.count_if(found).alias("found"))
        .withColumn("found_rate", F.col("found") / F.col("searches"))
    )


SEARCH_SUCCESS_SQL = f"""WITH {ACCESS_LOG_PARSED},
steps AS (
  SELECT *, starts_with(url, '/item/') AS is_item,
    list_filter(string_split(string_split(substr(url, 9), '#')[1], '&'), lambda part: starts_with(part, 'q='))[1] AS q
  FROM access_valid WHERE method = 'GET' AND (starts_with(url, '/item/') OR starts_with(url, '/search?'))
),
terms AS (SELECT *, CASE WHEN NOT is_item THEN trim(lower(url_decode(replace(substr(q, 3), '+', ' '))), ' ') END AS term FROM steps),
ordered AS (
  SELECT *, lead(is_item) OVER w AS item_next, lead(ts_s) OVER w - ts_s AS pause
  FROM terms WHERE is_item OR term <> '' WINDOW w AS (PARTITION BY ip ORDER BY ts_s, source_file, line_no)
)
SELECT term, count(*) AS searches, count(*) FILTER (item_next AND pause <= 1800) AS found,
  count(*) FILTER (item_next AND pause <= 1800) / count(*) AS found_rate
FROM ordered WHERE NOT is_item GROUP BY term"""
