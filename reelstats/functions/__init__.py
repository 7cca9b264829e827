"""Column expressions shared by the operators; all run inside Spark's codegen."""

from reelstats.functions.columns import (
    EXCLUDED_GENRES,
    VALID_STARS,
    as_month_date,
    epoch_to_month,
    epoch_to_timestamp,
    has_all_genres,
    is_valid_vote,
    months_since_release,
    parse_genres,
    parse_title_id,
    rating_halves,
    title_url,
    truncated_tenths,
    vote_rejection_reason,
    years_since_release,
)

__all__ = [
    "EXCLUDED_GENRES",
    "VALID_STARS",
    "as_month_date",
    "epoch_to_month",
    "epoch_to_timestamp",
    "has_all_genres",
    "is_valid_vote",
    "months_since_release",
    "parse_genres",
    "parse_title_id",
    "rating_halves",
    "title_url",
    "truncated_tenths",
    "vote_rejection_reason",
    "years_since_release",
]
