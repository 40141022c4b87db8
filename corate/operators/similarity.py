"""Scores, thresholds and rounding on the per-pair sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scoring import cosine, round_half_up, strictly_above

# The job's pair thresholds: more than 10 co-ratings and a raw score above 0.95.
COUNT_ABOVE = 10
SCORE_ABOVE = 0.95
SCORE_DIGITS = 4


def cosine_scores(stats: DataFrame) -> DataFrame:
    """(movie_a, movie_b, score, co_count): the unrounded co-rater cosine per pair."""
    return stats.select(
        "movie_a", "movie_b",
        cosine(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")).alias("score"),
        "co_count",
    )


def filter_similar(scored: DataFrame, count_above: int = COUNT_ABOVE,
                   score_above: float = SCORE_ABOVE) -> DataFrame:
    """Keep ``co_count > count_above`` and a raw ``score > score_above`` (NaN fails)."""
    return scored.where((F.col("co_count") > F.lit(count_above))
                        & strictly_above(F.col("score"), score_above))


def round_scores(scored: DataFrame, digits: int = SCORE_DIGITS) -> DataFrame:
    """Replace ``score`` by its value rounded half-up to ``digits`` decimals."""
    return scored.withColumn("score", round_half_up(F.col("score"), digits))
