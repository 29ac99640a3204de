"""Offline evaluation and tuning of the recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithnet.graph.edges import directed_edges, undirected_edges
from kithnet.graph.paths import exclude_connected
from kithnet.graph.similarity import recommend_jaccard
from kithnet.operators import evaluation
from kithnet.operators.evaluation import Holdout, to_ground_truth
from kithnet.plans import tuning
from kithnet.plans.scoring import publish_user_metrics, read_edges
from kithnet.queries import shared_sql as sql
from kithnet.queries.influence import compute_user_metrics
from kithnet.queries.recommendations import edges_of
from kithnet.queries.trial import (
    RAW_TABLE_NAMES,
    AS_OF,
    create_scratch_path,
    create_scratch_workspace,
)
from kithnet.sources.dataset import Dataset
from kithnet.sources.scratch import scratch_scope
from kithnet.workspace import Workspace


def _ground_truth_ctes(edges: str) -> str:
    return f"""truth AS (SELECT DISTINCT src AS user_id, dst AS recommended_user_id, true AS is_hit FROM {edges}),
    targets AS (SELECT user_id, count(*) AS target_count FROM truth GROUP BY user_id)"""


def _hit_counts_cte(predictions_sql: str, group_by: str = "user_id") -> str:
    return f"""tallies AS (
        SELECT {group_by}, count(*) AS prediction_count, count(is_hit) AS hits
        FROM ({predictions_sql}) LEFT JOIN truth USING (user_id, recommended_user_id) GROUP BY {group_by}
    )"""


def _arm_metrics_sql(join_type: str = "JOIN") -> str:
    return f"""SELECT {sql.arm()} AS experiment_variant, count(*) AS evaluated_users,
           avg(coalesce(hits, 0) / 10) AS precision_at_k, avg(coalesce(hits, 0) / target_count) AS recall
    FROM targets {join_type} tallies USING (user_id) GROUP BY ALL"""


_TOP_TEN_SQL = "SELECT * FROM scored QUALIFY rank() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC) <= 10"


def edge_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the train/test split of the connections and count rows per user pair and subset."""
    train, test = tuning.publish_split(
        Dataset(spark, folder)["connections"], create_scratch_path(spark)
    )
    split_df = train.withColumn("subset", lit("train")).union(
        test.withColumn("subset", lit("test"))
    )
    return (
        split_df.groupBy(*split_df.columns)
        .count()
        .selectExpr("user_a", "user_b", "count AS copies", "subset")
    )


HOLDOUT_SPLIT_SQL = f"""
WITH {sql.EDGES}
SELECT src AS user_a, dst AS user_b, count(*) AS copies, CASE WHEN {sql.IS_TEST} THEN 'test' ELSE 'train' END AS subset
FROM edges GROUP BY src, dst"""


def _holdout_with_fresh_metrics(workspace: Workspace) -> Holdout:
    edges = read_edges(workspace)
    publish_user_metrics(workspace, AS_OF.date(), edges)
    return tuning.build_holdout(workspace, edges)


def holdout_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return precision@10 and recall@10 per variant on a 20% holdout of the connections."""
    workspace = create_scratch_workspace(Dataset(spark, folder), raw=RAW_TABLE_NAMES)
    with scratch_scope(spark):
        return tuning.evaluate(
            workspace, AS_OF, holdout=_holdout_with_fresh_metrics(workspace)
        )


def _holdout_evaluation_sql(scored_ctes: str) -> str:
    return f"WITH {sql.EDGES}, {sql.SPLIT}, {scored_ctes}, {_ground_truth_ctes('test')}, {_hit_counts_cte(_TOP_TEN_SQL)} {_arm_metrics_sql()}"


HOLDOUT_EVALUATION_SQL = _holdout_evaluation_sql(sql.scored_candidate_ctes("train"))


def weight_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout precision and recall per trial, and promote the best weights to the control variant."""
    data = Dataset(spark, folder)
    workspace = create_scratch_workspace(data, raw=RAW_TABLE_NAMES)
    trials = evaluation.read_trials(data["weight_trials"])
    with scratch_scope(spark):
        return tuning.tune(
            workspace, trials, holdout=_holdout_with_fresh_metrics(workspace)
        )


_TOP_TEN_PER_TRIAL_SQL = f"""
SELECT * FROM features, weight_trials
QUALIFY rank() OVER (PARTITION BY trial_id, user_id ORDER BY round({sql.SCORE}, 9) DESC) <= 10"""

WEIGHT_TUNING_SQL = f"""
WITH {sql.EDGES}, {sql.SPLIT}, {sql.scored_candidate_ctes("train")},
{_ground_truth_ctes("test")}, {_hit_counts_cte(_TOP_TEN_PER_TRIAL_SQL, "trial_id, user_id")}
SELECT trial_id, coalesce(avg(hits / 10), 0) AS precision_at_k, coalesce(avg(hits / target_count), 0) AS recall,
       row_number() OVER (ORDER BY sum(hits) DESC, trial_id) = 1 AS is_best
FROM weight_trials LEFT JOIN (tallies JOIN targets USING (user_id)) USING (trial_id) GROUP BY trial_id"""

TUNED_WEIGHTS_SQL = f"""
SELECT coalesce(max(w_mutual), 0.5), coalesce(max(w_influence), 0.3),
       coalesce(max(w_activity), 0.1), coalesce(max(w_recency), 0.1)
FROM weight_trials JOIN ({WEIGHT_TUNING_SQL}) USING (trial_id) WHERE is_best"""

TUNED_EVALUATION_SQL = _holdout_evaluation_sql(
    sql.scored_candidate_ctes("train", TUNED_WEIGHTS_SQL)
)


def leak_free_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall per variant on connections made after the input snapshot, avoiding leakage."""
    data = Dataset(spark, folder)
    edges = edges_of(data)
    future_edges = exclude_connected(directed_edges(data["edge_events"]), edges)
    return evaluation.evaluate_holdout(
        Holdout.of(edges, future_edges, compute_user_metrics(data)),
        include_uncovered=True,
    )


LEAK_FREE_EVALUATION_SQL = f"""
WITH {sql.EDGES}, {sql.NEW_EDGES}, {sql.scored_candidate_ctes()},
later AS (SELECT * FROM new_edges WHERE src <> dst EXCEPT SELECT * FROM edges),
{_ground_truth_ctes("later")}, {_hit_counts_cte(_TOP_TEN_SQL)} {_arm_metrics_sql("LEFT JOIN")}"""


def jaccard_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jaccard recommender's precision and recall on the same holdout as the main recommender."""
    train, test = evaluation.split_edges(Dataset(spark, folder)["connections"])
    recommendations = recommend_jaccard(undirected_edges(train), pad_zeros=False)
    return evaluation.variant_precision_recall(
        evaluation.list_precision_recall(
            recommendations, to_ground_truth(directed_edges(test))
        )
    )


_TOP_TEN_SIMILAR_SQL = """
SELECT src AS user_id, dst AS recommended_user_id FROM overlap ANTI JOIN adjacent USING (src, dst)
QUALIFY row_number() OVER (PARTITION BY src ORDER BY jaccard DESC, dst) <= 10"""

JACCARD_EVALUATION_SQL = f"""
WITH {sql.EDGES}, {sql.SPLIT}, {sql.neighbour_overlap_ctes("train")}, {_ground_truth_ctes("test")}, {_hit_counts_cte(_TOP_TEN_SIMILAR_SQL)}
{_arm_metrics_sql()}"""


def top_k_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top 10 stored recommendations, including ties."""
    return evaluation.top_k_with_ties(Dataset(spark, folder)["serving_recommendations"])


TOP_TEN_WITH_TIES_SQL = """
SELECT * FROM serving_recommendations QUALIFY rank() OVER (PARTITION BY user_id ORDER BY score DESC) <= 10"""


def user_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of each user's top 10 stored recommendations against their later connections."""
    data = Dataset(spark, folder)
    ground_truth = to_ground_truth(directed_edges(data["edge_events"]))
    return evaluation.user_precision_recall(
        data["serving_recommendations"], ground_truth
    )


USER_PRECISION_RECALL_SQL = f"""
WITH {sql.NEW_EDGES}, {_ground_truth_ctes("new_edges")}, {_hit_counts_cte(TOP_TEN_WITH_TIES_SQL)}
SELECT user_id, CASE WHEN t.prediction_count > 0 THEN {sql.arm()} END AS experiment_variant, target_count,
       coalesce(t.prediction_count, 0) AS prediction_count, coalesce(t.hits, 0) AS hits,
       coalesce(t.hits, 0) / 10 AS precision_at_k, coalesce(t.hits, 0) / target_count AS recall
FROM targets LEFT JOIN tallies t USING (user_id)"""


def served_quality_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate stored recommendations per variant at k = 1, 3, 5 and 10, counting users without any as misses."""
    data = Dataset(spark, folder)
    return evaluation.quality_by_cutoff(
        data["serving_recommendations"],
        to_ground_truth(directed_edges(data["edge_events"])),
    )


QUALITY_BY_CUTOFF_SQL = f"""
WITH {sql.NEW_EDGES}, {sql.LISTS}, {_ground_truth_ctes("new_edges")}, per_user AS (
    SELECT user_id, k, target_count, count(list_position) > 0 AS covered,
           count(*) FILTER (is_hit AND list_position <= k) AS hits,
           coalesce(sum(1 / log2(list_position + 1)) FILTER (is_hit AND list_position <= k), 0) AS gain,
           (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) r(place) WHERE place <= least(k, target_count)) AS ideal
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS k FROM targets)
    LEFT JOIN lists USING (user_id) LEFT JOIN truth USING (user_id, recommended_user_id)
    GROUP BY user_id, k, target_count
)
SELECT {sql.arm()} AS experiment_variant, k, count(*) AS evaluated_users, count(*) FILTER (covered) AS covered_users,
       avg(hits / k) AS precision_at_k, avg(hits / target_count) AS recall, avg(gain / ideal) AS ndcg
FROM per_user GROUP BY 1, 2"""
