"""Run one job from the command line and store its result as Parquet.

    python -m recoforge recommend_collaborative /data/tables --output /data/out/recs
    python -m recoforge --list

The session comes from the usual Spark configuration (``spark-submit``
options or ``spark-defaults.conf``); ``spark.checkpoint.dir`` must name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recoforge.plans import (approx, collaborative, content, histories, picks, profiles, rankings,
                             similar, status, titles)
from recoforge.session import DEFAULT_CONF
from recoforge.streaming import jobs as streams
from recoforge.streaming import recommendations

JOBS = {
    f.__name__: f for f in [
        profiles.clean_catalog, profiles.clean_ratings, profiles.join_ratings_catalog,
        profiles.validate_ratings, profiles.profile_columns, profiles.count_duplicate_rows,
        profiles.type_value_counts, profiles.distinct_counts, profiles.rating_distribution,
        profiles.catalog_name_collisions, profiles.export_catalog_sample,
        profiles.title_rating_stats, profiles.user_activity_stats, profiles.genre_popularity,
        profiles.user_genre_affinity, profiles.ratings_of_unknown_titles,
        profiles.reconcile_catalog_titles,
        collaborative.user_title_mean_ratings, collaborative.normalized_rating_cells,
        collaborative.rating_matrix_shape, collaborative.build_item_similarity,
        collaborative.build_item_similarity_by_id, collaborative.item_neighbours_collaborative,
        collaborative.item_neighbours_collaborative_by_id,
        collaborative.recommend_collaborative,
        content.genre_tokens, content.tfidf_weights, content.content_similarity_pairs,
        content.resolve_seed_names, content.item_neighbours_content, content.recommend_content,
        content.item_neighbours_summary,
        titles.parse_title_payloads, titles.complete_catalog, titles.title_versions, titles.lookup_titles_by_id,
        titles.title_cards, titles.title_tag_text, titles.top_rated, titles.airing_now,
        titles.browse_by_mood, titles.search_titles, titles.search_option_labels,
        similar.recommend_similar_pool, similar.similar_pool_summary,
        picks.parse_pick_payloads, picks.recommend_community, picks.dangling_pick_edges,
        picks.pick_graph_components, status.seed_status,
        rankings.extract_rankings, rankings.current_rankings, rankings.ranking_page_quality,
        rankings.title_rank_drift,
        approx.approx_distinct_users, approx.approx_title_rating_quantiles,
        approx.approx_popular_titles, approx.approx_item_neighbours_collaborative,
        approx.als_user_recommendations,
        streams.stream_upsert_titles, streams.stream_upsert_pick_lists,
        streams.stream_upsert_ratings, streams.stream_title_daily_ratings,
        streams.stream_search_requests, streams.stream_extract_rankings,
        recommendations.stream_recommend_from_saved_model,
        histories.watched_together, histories.evaluate_recommenders,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recoforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="store the result as Parquet at this new path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and the data folder")
    builder = SparkSession.builder.appName(f"recoforge-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
