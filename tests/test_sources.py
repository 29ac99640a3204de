"""Tests for file I/O, scratch storage and JDBC sources."""

import json
import time
from contextlib import nullcontext
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from kithnet import schemas
from kithnet.sources import scratch
from kithnet.sources.database import Database, read_jdbc, write_jdbc
from kithnet.sources.files import export_csv, read_csv_table
from kithnet.sources.filesystem import Location
from kithnet.sources.lines import read_lines
from kithnet.sources.weight_files import read_weights, save_weights
from kithnet.weights import Weights, random_trials
from kithnet.workspace import Workspace
from tests.awkward import TEXTS
from tests.support import assert_same_rows, make_timestamp, make_dataframe, rows


def test_csv_preserves_nulls_empty_strings_line_breaks_and_microseconds(
    crowded, tmp_path
):
    posts = [
        (n, None, text, make_timestamp(1, microseconds=n) if n else None)
        for n, text in enumerate(TEXTS)
    ]
    export_csv(make_dataframe(crowded, schemas.POSTS, posts), str(tmp_path))
    assert_same_rows(
        read_csv_table(crowded, str(tmp_path), schemas.POSTS, multiline=True), posts
    )


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product('",\\\r\n a\x00', repeat=length)
        ),
    ]
    users = [(n, text, texts[-n], text) for n, text in enumerate(texts)]
    export_csv(make_dataframe(spark, schemas.USERS, users), str(tmp_path))
    assert_same_rows(
        read_csv_table(spark, str(tmp_path), schemas.USERS, multiline=True), users
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_reader_accepts_blank_lines_and_crlf(spark, tmp_path, multiline):
    (tmp_path / "edges.csv").write_bytes(b"user_a,user_b\r\n1,2\r\n\r\n3,\r\n4,5")
    df = read_csv_table(spark, str(tmp_path / "edges.csv"), multiline=multiline)
    assert_same_rows(df, [(1, 2), (3, None), (4, 5)])


@pytest.mark.parametrize(
    ("characters", "splittable"),
    [('",\\ a\x00', True), ('",\n a', False), ('"\r a', False)],
)
def test_raw_file_is_splittable_unless_field_contains_line_break(
    spark, tmp_path, characters, splittable
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ),
    ]
    users = [(n, text, texts[-n], text) for n, text in enumerate(texts)]
    workspace = Workspace.under(session, str(tmp_path))
    export_csv(
        make_dataframe(session, schemas.USERS, users).coalesce(1),
        workspace.raw_path("users"),
    )
    df = workspace.read_raw("users")
    assert (df.select(spark_partition_id()).distinct().count() > 1) == splittable
    assert_same_rows(df, users)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    lines_by_file = {
        "a.csv": [f"line {n}" for n in range(40)],
        "b.csv": ["head", "", "tail"],
    }
    for filename, lines in lines_by_file.items():
        (tmp_path / filename).write_text("\n".join(lines))
    expected = [
        entry for lines in lines_by_file.values() for entry in enumerate(lines, 1)
    ]
    numbered_df = read_lines(session, str(tmp_path), "users").select(
        "line_id", "line_no", "line"
    )
    assert_same_rows(
        numbered_df, [(line_id, *entry) for line_id, entry in enumerate(expected, 1)]
    )


def test_weights_round_trip_and_use_defaults_for_missing_or_invalid_values(
    spark, tmp_path
):
    weights_path = tmp_path / "weights.json"
    assert read_weights(spark, str(weights_path)) == Weights()
    for weights in (Weights(0.1, 0.2, 0.3, 0.4), Weights(0.0, -1.0, 0.5, 2.0)):
        save_weights(spark, weights, str(weights_path))
        assert read_weights(spark, str(weights_path)) == weights
    weights_path.write_text(
        json.dumps(
            {
                "w_mutual": 1,
                "w_influence": None,
                "w_activity": "2",
                "w_recency": True,
                "note": 3,
            }
        )
    )
    assert read_weights(spark, str(weights_path)) == Weights(w_mutual=1.0)


# Synthetic examples of malformed files.
@pytest.mark.parametrize("text", ["", '{"w_mutual": 0.', "[0.5]", '{"w_mutual": NaN}'])
def test_malformed_weights_raise_value_error(spark, tmp_path, text):
    (tmp_path / "weights.json").write_text(text)
    with pytest.raises(ValueError, match="weights.json"):
        read_weights(spark, str(tmp_path / "weights.json"))


def test_random_trials_start_with_defaults_and_are_deterministic_per_seed():
    trials = random_trials(6, seed=1)
    assert list(trials) == [1, 2, 3, 4, 5, 6] and trials[1] == Weights()
    assert trials == random_trials(6, seed=1) != random_trials(6, seed=2)
    assert all(
        sum(weights) == pytest.approx(1, abs=0.021) for weights in trials.values()
    )


def test_concurrent_create_once_keeps_first_committed_directory(spark, tmp_path):
    output_dir = Location(spark, str(tmp_path / "result"))

    def write_and_lose_race(staging_dir: Location) -> None:
        (staging_dir / "by").write_text("slow")
        assert output_dir.create_once(
            lambda other_staging_dir: (other_staging_dir / "by").write_text("quick")
        )

    assert not output_dir.create_once(write_and_lose_race)
    assert (output_dir / "by").read_text() == "quick"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_table = scratch.Saved(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_table = scratch.Saved(spark.range(2))
        assert (scoped_table.count, Path(scoped_table.path).exists()) == (2, True)
    assert scoped_table.path.startswith(scratch.checkpoint_root(spark))
    assert not Path(scoped_table.path).exists() and outer_table.rows.count() == 3


def test_metrics_are_computed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", 0.01)
    saved = scratch.Saved(spark.range(4), total=F.sum("id"))
    assert (saved.count, saved["total"]) == (4, 6)


@pytest.mark.parametrize(
    ("master", "allowed"),
    [("local[4]", True), ("local-cluster[2,1,9]", False), ("yarn", False)],
)
def test_checkpoint_dir_is_required_outside_local_mode(master, allowed):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with (
        nullcontext()
        if allowed
        else pytest.raises(RuntimeError, match="spark.checkpoint.dir")
    ):
        scratch.checkpoint_root(session)


@pytest.fixture
def database(spark) -> Database:
    return Database.of_session(spark)


def test_upsert_creates_table_and_is_idempotent(spark, database):
    schema = "user_id long, other long, score double"
    write_jdbc(
        make_dataframe(spark, schema, [(1, 2, 0.5), (1, 3, None)]),
        database,
        "pairs",
        keys=["user_id", "other"],
    )
    for _ in range(2):
        write_jdbc(
            make_dataframe(spark, schema, [(1, 3, 0.7), (2, 3, 0.1)]),
            database,
            "pairs",
            keys=["user_id", "other"],
        )
        assert_same_rows(
            read_jdbc(spark, database, "pairs", "user_id"),
            [(1, 2, 0.5), (1, 3, 0.7), (2, 3, 0.1)],
        )


def test_failed_upsert_leaves_table_unchanged(spark, database):
    write_jdbc(
        make_dataframe(spark, schemas.INFLUENCE_SCORES, [(1, 0.5)]), database, "scores"
    )
    duplicate_key_df = make_dataframe(
        spark, schemas.INFLUENCE_SCORES, [(1, 0.9), (2, 0.1), (2, 0.2)]
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        write_jdbc(duplicate_key_df, database, "scores", keys=["user_id"])
    assert rows(read_jdbc(spark, database, "scores", "user_id")) == [(1, 0.5)]


def test_failed_append_writes_no_rows(spark, database):
    partially_failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS user_id", "1D / (7 - id) AS score"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_jdbc(partially_failing_df, database, "appended")
    assert rows(read_jdbc(spark, database, "appended", "user_id")) == []
