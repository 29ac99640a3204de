"""User-post affinity, modelled as a mixture of per-user author preference and global post popularity.

A user with n reactions, n_a of them to author a, next reacts to post p by that author with probability

    (n_a * P(p | a) + prior * P(p)) / (n + prior)

Users with little history are smoothed towards global popularity; `prior` sets the smoothing strength.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from kithnet.operators.posts import reactions
from kithnet.operators.ranking import top_n_unseen, top_n
from kithnet.operators.skew import HotKeys, skew_safe_lookup
from kithnet.sources.scratch import Saved, materialize

PRIOR_GRID = [2.0**exponent for exponent in range(-2, 11)]


def reaction_pairs(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return distinct (`user_id`, `post_id`) reaction pairs for known posts, with each post's `author_id`."""
    pairs = reactions(interactions).select("user_id", "post_id").dropna().distinct()
    return skew_safe_lookup(
        pairs, posts.selectExpr("post_id", "user_id AS author_id"), "post_id"
    )


class AffinityModel:
    """Reaction counts for the mixture model, with the prior selected by leave-one-out likelihood."""

    def __init__(self, pairs: DataFrame):
        saved = Saved(pairs)
        self.pairs = saved.rows
        self.total = max(saved.count, 1)
        self.tastes = materialize(
            self.pairs.dropna()
            .groupBy("user_id", "author_id")
            .agg(count("*").alias("taste"))
        )
        self.users = self.pairs.groupBy("user_id").agg(count("*").alias("history"))
        post_counts = self.pairs.groupBy("post_id", "author_id").agg(
            count("*").alias("fans")
        )
        author_counts = self.tastes.groupBy("author_id").agg(
            F.sum("taste").alias("author_fans")
        )
        self.posts = materialize(
            skew_safe_lookup(post_counts, author_counts, "author_id", "left")
        )
        self.prior = self._likeliest_prior()

    def suggest(self, k: int = 10) -> DataFrame:
        """Return each user's top k posts by affinity, excluding posts they have already reacted to.

        Affinity increases with popularity within one author, and across all authors the user has not reacted to. The
        exact top k is therefore among the k most popular unseen posts per previously reacted-to author and overall.
        """
        order_by = [desc("fans"), "post_id"]
        author_candidates = top_n_unseen(
            self.tastes,
            self.posts,
            "post_id",
            order_by,
            self.pairs,
            k,
            shelf=["author_id"],
        )
        global_candidates = top_n_unseen(
            self.users, self.posts, "post_id", order_by, self.pairs, k
        )
        new_author_candidates = global_candidates.join(
            self.tastes, ["user_id", "author_id"], "left_anti"
        )
        numerator = f"zeroifnull(taste * fans / author_fans) + {self.prior}D * fans / {self.total}"
        scored = self._with_user_counts(
            author_candidates.unionByName(new_author_candidates)
        ).selectExpr(
            "user_id",
            "post_id",
            f"({numerator}) / (history + {self.prior}D) AS affinity",
        )
        top_k = top_n(scored, ["user_id"], [desc("affinity"), "post_id"], k)
        return top_k.select("user_id", "list_position", "post_id", "affinity")

    def _with_user_counts(self, df: DataFrame) -> DataFrame:
        join_keys = ["user_id", "author_id"]
        with_author_counts = HotKeys.of(self.pairs, join_keys).join(
            df, self.tastes, join_keys, "left"
        )
        return HotKeys.of(self.pairs, "user_id").join(
            with_author_counts, self.users, "user_id"
        )

    def _likeliest_prior(self) -> float:
        pair_stats = self._with_user_counts(
            skew_safe_lookup(
                self.pairs.drop("author_id"), self.posts.filter("fans > 1"), "post_id"
            )
        )
        author_term = "zeroifnull((taste - 1) * (fans - 1) / (author_fans - 1))"
        log_likelihoods = pair_stats.selectExpr(
            *(
                f"zeroifnull(sum(ln(({author_term} + {prior}D * (fans - 1) / {self.total}) / (history - 1 + {prior}D))))"
                for prior in PRIOR_GRID
            )
        ).first()
        return max(zip(log_likelihoods, PRIOR_GRID, strict=True))[1]
