"""Tests for physical plans when no table is small enough to broadcast."""

import re

import pytest

from kithnet.graph.edges import degrees, unit_weight_edges
from kithnet.operators import posts, serving, sketches
from kithnet.queries.trial import AS_OF
from kithnet.sources.dataset import Dataset
from tests.awkward import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="module")
def data(crowded, tmp_path_factory) -> Dataset:
    return Dataset(
        crowded,
        write_tables(tmp_path_factory.mktemp("plans"), build_edge_case_tables()),
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_in_and_out_degrees_use_one_scan_and_one_shuffle(data, plan_of):
    plan = plan_of(degrees(unit_weight_edges(data["connections"])))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)


def test_payloads_apply_partial_limit_before_single_shuffle(data, plan_of):
    plan = plan_of(serving.recommendation_payloads(data["serving_recommendations"]))
    assert steps(plan, "Exchange") == 1 and "row_number(), 5, Partial" in plan


def test_user_id_filter_is_pushed_down(data, plan_of):
    recommendations_df = serving.get_served_recommendations(
        data["serving_recommendations"], data["serving_users"], user_ids=[1, 2]
    )
    assert "In(user_id, [1,2])" in plan_of(recommendations_df)


def test_feed_pushes_down_filters_and_prunes_content_column(data, plan_of):
    edges_df = unit_weight_edges(data["connections"]).distinct()
    plan = plan_of(
        posts.rank_feed(edges_df, data["posts"], data["post_interactions"], AS_OF)
    )
    assert (
        "LessThanOrEqual(created_at" in plan
        and "In(interaction_type" in plan
        and "content" not in plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        lambda data: posts.author_engagement(data["posts"], data["post_interactions"]),
        lambda data: sketches.audience_estimates(
            data["posts"], data["post_interactions"]
        ),
        lambda data: serving.exposure_metrics(
            data["serving_recommendations"], data["serving_users"]
        ),
    ],
)
def test_time_range_and_pairwise_metrics_avoid_nested_loop_joins_and_python_udfs(
    data, plan_of, analysis
):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(analysis(data)))


def test_dataset_disables_union_output_partitioning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.unionOutputPartitioning", "true")
    Dataset(session, str(tmp_path))
    assert session.conf.get("spark.sql.unionOutputPartitioning") == "false"
