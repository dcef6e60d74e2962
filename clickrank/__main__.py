"""Run a batch job and write its result: ``python -m clickrank <job> <data_dir> <output_path>``.

``data_dir`` holds the stored tables as ``<name>.parquet``.  The result is
written as Parquet (overwriting ``output_path``); ``--show N`` also prints N
rows.  Session settings come from ``spark-submit`` or ``--conf`` options.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans import items, pages, purchases, recommendations, searches, shoppers, topic, traffic, visits
from clickrank.sources.sinks import write_table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "behavior_events": items.valid_behavior_events,
    "behavior_rejects": items.behavior_rejects_table,
    "page_view_events": items.page_view_events,
    "item_window_counts": items.item_window_counts,
    "category_window_counts": items.category_window_counts,
    "hot_items": items.hot_items,
    "hot_items_sql": items.hot_items_sql,
    "hot_items_report": items.hot_items_report,
    "hot_items_changelog": items.hot_items_changelog,
    "hot_categories": items.hot_categories,
    "hot_items_per_category": items.hot_items_per_category,
    "hot_items_by_behavior": items.hot_items_by_behavior,
    "hot_items_day_window": items.hot_items_day_window,
    "page_views_per_hour": items.page_views_per_hour,
    "unique_visitors_per_hour": items.unique_visitors_per_hour,
    "requests": pages.valid_requests,
    "access_log_rejects": pages.access_log_rejects_table,
    "get_requests": pages.get_requests,
    "page_window_counts": pages.page_window_counts,
    "hot_pages": pages.hot_pages,
    "hot_client_ips": pages.hot_client_ips,
    "hot_pages_report": pages.hot_pages_report,
    "site_visits": visits.site_visits,
    "search_success": searches.search_success,
    "user_retention": shoppers.user_retention,
    "item_conversion": shoppers.item_conversion,
    "open_carts": shoppers.open_carts,
    "next_viewed_items": shoppers.next_viewed_items,
    "purchase_paths": purchases.purchase_paths,
    "items_bought_together": purchases.items_bought_together,
    "item_recommendations": recommendations.item_recommendations,
    "traffic_subtotals": traffic.traffic_subtotals,
    "trending_items": traffic.trending_items,
    "item_visitors_rolling": traffic.item_visitors_rolling,
    "topic_events": topic.behavior_topic_events_batch,
    "topic_rejects": topic.behavior_topic_rejects_batch,
    "hot_items_topic_batch": topic.hot_items_topic_batch,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m clickrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    parser.add_argument("--show", type=int, default=0, help="also print this many rows")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"clickrank-{args.job}")
        for setting in args.conf:
            key, _, value = setting.partition("=")
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    write_table(result, args.output_path)
    if args.show:
        spark.read.parquet(args.output_path).show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
