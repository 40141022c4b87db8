"""Run one job over a data folder and store its result as Parquet, or the whole job on text files.

    python -m corate similar_movies /data/ml /out/similar
    python -m corate text_files /data/ratings.dat /data/movies.dat /out/neighbors
    python -m corate text_files /data/u.data /data/u.item /out/neighbors --layout tab --resume

The data folder holds the ``ratings``, ``movies``, ``rating_lines`` and
``movie_lines`` Parquet tables.  Jobs that keep their own stages write them
below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from corate.plans import (
    evaluation, graph, ingest, jobs, outputs, recommend, refresh, reports, similarity, steps, variants)
from corate.session import build_session

JOBS = {
    "similar_movies": similarity.similar_movies,
    "movie_similarities": similarity.movie_similarities,
    "top_neighbors_per_movie_id": similarity.top_neighbors_per_movie_id,
    "co_rated_pairs": steps.co_rated_pairs,
    "user_histories": steps.user_histories,
    "pair_stats": steps.pair_stats,
    "cosine_scores": steps.cosine_scores,
    "top_neighbors_per_title": steps.top_neighbors_per_title,
    "neighbor_slots_lost": steps.neighbor_slots_lost,
    "score_distribution": steps.score_distribution,
    "read_ratings_colon": ingest.read_ratings_colon,
    "read_ratings_tab": ingest.read_ratings_tab,
    "read_catalog_colon": ingest.read_catalog_colon,
    "read_catalog_pipe": ingest.read_catalog_pipe,
    "classify_rating_lines": ingest.classify_rating_lines,
    "rating_line_reject_report": ingest.rating_line_reject_report,
    "ratings_ingest_with_quarantine": ingest.ratings_ingest_with_quarantine,
    "catalog_ingest": ingest.catalog_ingest,
    "movie_similarity_job": jobs.movie_similarity_job,
    "movie_similarity_job_tab_layout": jobs.movie_similarity_job_tab_layout,
    "write_neighbors_text": outputs.write_neighbors_text,
    "movie_rating_stats": reports.movie_rating_stats,
    "user_rating_stats": reports.user_rating_stats,
    "rating_value_histogram": reports.rating_value_histogram,
    "late_ratings_report": reports.late_ratings_report,
    "latest_rating_per_user_movie": reports.latest_rating_per_user_movie,
    "merge_catalog_updates": reports.merge_catalog_updates,
    "catalog_coverage_report": reports.catalog_coverage_report,
    "threshold_sweep": reports.threshold_sweep,
    "mirrored_neighbors": reports.mirrored_neighbors,
    "whole_column_cosine": variants.whole_column_cosine,
    "pearson_movie_similarity": variants.pearson_movie_similarity,
    "jaccard_movie_similarity": variants.jaccard_movie_similarity,
    "sampled_cosine_similarities": variants.sampled_cosine_similarities,
    "minhash_similar_movies": variants.minhash_similar_movies,
    "similarity_snapshot_diff": refresh.similarity_snapshot_diff,
    "daily_similarity_refresh": refresh.daily_similarity_refresh,
    "similarity_graph_components": graph.similarity_graph_components,
    "similarity_graph_pagerank": graph.similarity_graph_pagerank,
    "item_based_rating_predictions": recommend.item_based_rating_predictions,
    "evaluate_item_based_predictions": recommend.evaluate_item_based_predictions,
    "recommend_movies_for_users": recommend.recommend_movies_for_users,
    "top_neighbors_by_pearson": variants.top_neighbors_by_pearson,
    "recommendation_coverage_report": evaluation.recommendation_coverage_report,
    "evaluate_recommendation_lists": evaluation.evaluate_recommendation_lists,
    "missing_neighbor_reasons": evaluation.missing_neighbor_reasons,
    "als_rating_model": recommend.als_rating_model,
    "factor_movie_neighbors": recommend.factor_movie_neighbors,
    "movie_taste_clusters": recommend.movie_taste_clusters,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corate", description=__doc__.splitlines()[0])
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", default=None)
    chosen = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in sorted(JOBS):
        one = chosen.add_parser(name, parents=[common])
        one.add_argument("data_folder")
        one.add_argument("output")
    files = chosen.add_parser("text_files", parents=[common], help="rating and catalog files to neighbor text")
    files.add_argument("ratings")
    files.add_argument("catalog")
    files.add_argument("output")
    files.add_argument("--layout", choices=sorted(jobs.CATALOG_LAYOUT_FOR), default="colon")
    files.add_argument("--resume", action="store_true", help="reuse the finished steps of a stopped run")
    files.add_argument("--on-bad-id", choices=["drop", "error"], default="drop")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.job == "text_files":
        jobs.similarity_job_on_files(spark, args.ratings, args.catalog, args.output, args.layout, args.resume,
                                     args.on_bad_id)
    else:
        JOBS[args.job](spark, args.data_folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
