"""Every threshold of the analysis in one frozen object.

The defaults are the values the analysis was designed around; pass a
modified copy (``dataclasses.replace``) to tune a run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Keywords that mark a post as Iranian when found, case-insensitively, in its
# hashtag text, caption or username: six Persian hashtags, then five Latin words.
NATIONALITY_KEYWORDS = (
    "#قهوه",
    "#اسپرسو",
    "#کافه",
    "#ایران",
    "#تهران",
    "#ایرانی",
    "iran",
    "tehran",
    "persian",
    "farsi",
    "persia",
)

# Unicode blocks of the Arabic script (Arabic, Arabic Supplement, Arabic
# Extended-A, Presentation Forms-A and -B) as a Java regex class.
PERSIAN_SCRIPT_CLASS = (
    r"[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}"
    r"\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]"
)

# Tags used by the popular-hashtag rule when no post carries any tag.
FALLBACK_POPULAR_TAGS = ("#coffee", "#espresso")


@dataclass(frozen=True)
class Settings:
    """Thresholds and model parameters of one analysis run."""

    # frequent itemsets
    min_support: float = 0.08
    max_itemset_size: int = 7
    # baskets
    viral_basket_likes: float = 5000.0
    high_activity_posts: int = 50
    medium_activity_posts: int = 20
    high_engagement_likes: float = 5000.0
    medium_engagement_likes: float = 1000.0
    # isolation forest
    seed: int = 42
    n_trees: int = 100
    max_samples: int = 256
    post_contamination: float = 0.1
    user_contamination: float = 0.05
    content_contamination: float = 0.1
    # outlier categories
    high_likes: float = 100_000.0
    low_likes: float = 1.0
    low_activity_posts: int = 5
    engagement_quantile: float = 0.75
    short_video_seconds: float = 5.0
    popular_tags_top_n: int = 10
    # fraud rules
    consistency_max: float = 0.1
    consistency_min_posts: int = 5
    consistency_min_avg_likes: float = 100.0
    like_to_play_max: float = 2.0
    like_fraud_min_avg_likes: float = 100.0
    play_to_like_max: float = 50.0
    view_fraud_min_avg_plays: float = 1000.0
    spike_factor: float = 10.0
    comment_to_play_max: float = 0.5
    comment_fraud_min_avg_comments: float = 20.0
    fraud_epsilon: float = 1e-6
    # weekly growth: likes at least this many times the previous week's
    growth_factor: float = 10.0
    # rising tags: window length in days and growth needed over the window before
    rising_window_days: int = 28
    rising_factor: float = 2.0
    # like levels: posts needed on each side of a shift
    level_min_posts: int = 5
    # hashtag suggestions per account
    suggested_tags: int = 5
    # like forecasts: share of posts to learn from, hash slots of traits, ridge penalty, weight of the mean
    forecast_learn_percent: int = 80
    forecast_trait_slots: int = 1024
    forecast_ridge: float = 0.3
    forecast_prior_posts: float = 0.3
    # dashboards
    histogram_bins: int = 50
    top_n: int = 10
    min_posts_for_ranking: int = 3
    duration_min_points: int = 10
    # nationality heuristic
    nationality_keywords: tuple[str, ...] = field(default=NATIONALITY_KEYWORDS)
    nationality_labels: tuple[str, str] = ("Iranian", "International")

    @property
    def popular_tags_count(self) -> int:
        return max(1, self.popular_tags_top_n // 2)


DEFAULT_SETTINGS = Settings()
