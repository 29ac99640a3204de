"""Test batch job outputs: published files, weights, evaluation records and serving tables."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kithnet import schemas, tables
from kithnet.cli import main
from kithnet.operators.evaluation import split_edges
from kithnet.plans.refresh import refresh
from kithnet.weights import ArmWeights, random_trials
from kithnet.workspace import CACHE, RANKS, RECOMMENDATIONS, USER_METRICS, Workspace
from tests.support import assert_same_rows, make_timestamp, make_dataframe, rows

# A synthetic network small enough to compute the scores by hand.
RAW_FILES = {
    "users": "user_id,name,username,email\n"
    + "".join(f"{n},User {n},user{n},\n" for n in range(1, 8)),
    "connections": "user_a,user_b\n1,2\n1,2\n1,3\n2,3\n2,4\n3,1\n3,4\n3,5\n4,4\n4,6\n5,6\n",
    "posts": "post_id,user_id,content,created_at\n"
    + "".join(
        f"{day},{user},,2025-06-{day:02} 12:00:00\n"
        for day, user in [(2, 1), (10, 1), (9, 4), (1, 5), (11, 6)]
    ),
}
EXPECTED_SCORES = [
    (1, 4, 6.963928),
    (1, 5, 2.460443),
    (2, 6, 4.530963),
    (2, 1, 2.512833),
    (2, 5, 2.122833),
    (3, 6, 6.074618),
    (3, 2, 3.226408),
]


def run(workspace: Workspace, *command) -> None:
    main(["--root", str(Path(workspace.raw).parent), *map(str, command)])


def write(path: str | Path, text: str) -> Path:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text)
    return Path(path)


def read_csv_rows(folder: str) -> list[dict]:
    return [
        row
        for file in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_refresh_fails_without_partial_writes_and_is_idempotent(spark, workspace):
    store = workspace.store()
    stale = [(1, 4, 99.0), (9, 1, None)]
    store.add(
        {
            tables.RECOMMENDATIONS: make_dataframe(
                spark, schemas.SERVING_RECOMMENDATIONS, stale
            )
        }
    )
    for table in ("users", "connections"):
        write(workspace.raw_path(table), RAW_FILES[table])
    with pytest.raises(AnalysisException, match="posts.csv"):
        refresh(workspace, make_timestamp(10).date())
    assert_same_rows(store.read(tables.RECOMMENDATIONS), stale)
    assert not Path(workspace.output).exists()

    write(workspace.raw_path("posts"), RAW_FILES["posts"])
    for _ in range(2):
        refresh(workspace, make_timestamp(10).date())
        assert_same_rows(
            store.read(tables.RECOMMENDATIONS),
            [*EXPECTED_SCORES, (9, 1, None)],
            tolerance=1e-6,
        )
        assert_same_rows(
            store.read(tables.PROFILES).select("name"),
            [(f"User {n}",) for n in range(1, 7)],
        )

    assert [
        workspace.read_published(table).count()
        for table in (USER_METRICS, RANKS, RECOMMENDATIONS)
    ] == [7, 6, 7]
    assert len(read_csv_rows(workspace.output_path("user_metrics_sample"))) == 7
    assert [
        row["user_id"]
        for row in read_csv_rows(workspace.output_path("pagerank_scores_top"))
    ] == list("463215")
    assert [
        row["user_id"]
        for row in read_csv_rows(workspace.output_path("recommendations_top"))
    ] == list("1323212")
    cached = {
        key: json.loads(value)
        for key, value, _ in rows(workspace.read_published(CACHE))
    }
    assert cached["recs:9"] == [{"recommended_user_id": 1, "score": None}]
    assert [entry["recommended_user_id"] for entry in cached["recs:2"]] == [6, 1, 5]
    assert {
        table: Path(workspace.raw_path(table)).read_text() for table in RAW_FILES
    } == RAW_FILES


def test_cli_release_tunes_control_weights_and_records_evaluation(
    spark, workspace, capsys
):
    run(workspace, "generate", "--users", 40, "--connections", 300, "--posts", 50)
    run(workspace, "release", "--as-of", "2025-06-30", "--seed", 3)
    [best_trial] = (
        spark.read.parquet(workspace.output_path("tuning")).filter("is_best").collect()
    )
    assert workspace.weights() == ArmWeights(
        control=random_trials(5, seed=3)[best_trial.trial_id]
    )

    run(workspace, "evaluate", "--as-of", "2025-07-01T02:00+02:00")
    folder = Path(workspace.output_path("evaluation"))
    first, second = (
        json.loads(file.read_text()) for file in sorted(folder.glob("history/*.json"))
    )
    assert (
        json.loads((folder / "latest.json").read_text())
        == second
        == {**first, "timestamp": make_timestamp(31).isoformat()}
    )
    assert (first["k"], first["weights"]["control"]) == (
        10,
        workspace.weights().control._asdict(),
    )
    assert first["variants"]["treatment"].keys() == {
        "evaluated_users",
        "precision_at_k",
        "recall",
    }

    capsys.readouterr()
    run(workspace, "recommendations", 1, 404, "--limit", 3)
    assert capsys.readouterr().out.count("treatment") == 3


def test_evaluation_logs_train_and_test_edge_counts(spark, workspace, caplog):
    for table, text in RAW_FILES.items():
        write(workspace.raw_path(table), text)
    run(workspace, "metrics")
    run(workspace, "evaluate")
    train, test = (
        split.count() for split in split_edges(workspace.read_raw("connections"))
    )
    assert (
        train + test == 11
        and f"Training on {train} edges and testing on {test}" in caplog.messages
    )


def test_purge_commits_stale_keys_and_deletes_atomically(spark, workspace):
    for table in ("users", "connections"):
        write(workspace.raw_path(table), RAW_FILES[table])
    initial_rows = [(1, 1, 0.1), (1, 2, 0.2), (1, 99, 0.3), (2, 1, None), (5, 7, 0.5)]
    workspace.store().add(
        {
            tables.RECOMMENDATIONS: make_dataframe(
                spark, schemas.SERVING_RECOMMENDATIONS, initial_rows
            )
        }
    )
    run(workspace, "cache", "--stale-only")
    assert workspace.read_published(CACHE).count() == 3
    for version in (2, 3):
        run(workspace, "purge", "--as-of", "2025-06-30")
        snapshot = workspace.store().snapshot()
        assert snapshot.version == version
        assert_same_rows(snapshot.read(tables.RECOMMENDATIONS), initial_rows[3:])
        assert_same_rows(
            snapshot.read(tables.STALE_KEYS), [("recs:1", 3, make_timestamp(30))]
        )
    run(workspace, "cache", "--stale-only")
    assert_same_rows(
        workspace.read_published(CACHE).select("cache_key"), [("recs:2",), ("recs:5",)]
    )


def test_connection_request_ingestion_is_idempotent(spark, workspace, tmp_path):
    write(workspace.raw_path("connections"), "user_a,user_b\n5,6\n")
    # Synthetic requests; the last one is truncated.
    requests = write(
        tmp_path / "in/requests.json",
        '{"user_a": 1, "user_b": "2"}\n' * 2 + '{"user_a": 1, "use',
    )
    for _ in range(2):
        run(workspace, "ingest-edges", requests, 1)
    assert_same_rows(workspace.read_raw("connections"), [(5, 6), (1, 2), (1, 2)])
    events = spark.read.json(workspace.events, recursiveFileLookup=True)
    assert (events.count(), events.select("event_id").distinct().count()) == (2, 2)
    rejected = spark.read.parquet(workspace.output_path("rejected_requests/*"))
    assert rows(rejected.select("line_no", "line")) == [(3, '{"user_a": 1, "use')]


def make_engagement_lines(spark, *entries: tuple[str, str]):
    ids = {"user_id": 2, "recommended_user_id": 1}
    bodies = (
        json.dumps({**ids, "experiment_variant": arm, "interaction_type": kind})
        for arm, kind in entries
    )
    return make_dataframe(
        spark,
        schemas.RAW_LINES,
        [(n, "engagements", "a", n, body) for n, body in enumerate(bodies)],
    )


def test_csv_load_quarantines_rejected_lines_with_raw_text(spark, workspace, tmp_path):
    # Synthetic users; one line is truncated.
    run(
        workspace,
        "load-csv",
        "users",
        write(tmp_path / "in.csv", 'header\n1,Old,a,\n2,"Torn\n1,"New, Name",a,\n'),
    )
    folder = workspace.output_path("loaded_users")
    table = spark.read.parquet(f"{folder}/table")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert rows(table.select(*schemas.USERS.names)) == [(1, "New, Name", "a", None)]
    assert_same_rows(
        quarantine.select("line", "status"),
        [("1,Old,a,", "superseded"), ('2,"Torn', "malformed")],
    )


@pytest.mark.parametrize("method", ["hash", "random"])
def test_train_test_split_assigns_each_row_exactly_once(spark, method):
    connections = spark.range(2_000).selectExpr(
        "id % 50 AS user_a", "id DIV 50 AS user_b"
    )
    train, test = map(rows, split_edges(connections, test_fraction=0.3, method=method))
    assert_same_rows(train + test, rows(connections))
    assert len(test) == pytest.approx(600, abs=90)
    assert method == "random" or not {(b, a) for a, b in test} & set(train)
