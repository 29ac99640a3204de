"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from kithnet import tables
from kithnet.functions.hashing import SEED
from kithnet.graph.edges import directed_edges
from kithnet.graph.pagerank import DAMPING, PUBLISHED_ITERATIONS
from kithnet.operators import serving
from kithnet.operators.parsing import CSV_FEEDS
from kithnet.operators.posts import DECAY_TRIALS, tune_decay
from kithnet.plans import ingest, loading, scoring, service, tuning
from kithnet.plans.refresh import refresh, release
from kithnet.plans.reports import report_experiment, report_from_database
from kithnet.session import build_session
from kithnet.sources.database import URL_SETTING, Database
from kithnet.sources.dataset import Dataset
from kithnet.sources.files import write_snapshot
from kithnet.sources.lines import read_lines
from kithnet.weights import random_trials
from kithnet.workspace import CACHE, FOLDERS, Workspace

Job = Callable[[Workspace, Namespace], None]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


_ARGUMENTS = {
    "--as-of": {
        "type": _utc_time,
        "default": "now",
        "help": "the time of the run, in UTC unless it names a zone",
    },
    "--seed": {"type": int, "default": SEED},
    "--users": {"type": int, "default": 10_000},
    "--connections": {"type": int, "default": 50_000},
    "--posts": {"type": int, "default": 20_000},
    "--iterations": {"type": int, "default": PUBLISHED_ITERATIONS},
    "--damping": {"type": float, "default": DAMPING},
    "--trials": {"type": int, "default": 5, "help": "how many weight vectors to try"},
    "--limit": {"type": int, "default": 10},
    "--interval": {
        "help": "keep running, with a micro-batch every so often, such as '10 seconds'"
    },
    "--daily": {"action": "store_true", "help": "apply each day's events together"},
    "--database": {
        "action": "store_true",
        "help": f"use the SQL database that {URL_SETTING} names",
    },
    "--stale-only": {
        "action": "store_true",
        "help": "renew only the entries whose keys are in the stale-key feed",
    },
    "--decays": {"type": float, "nargs": "+", "default": DECAY_TRIALS},
    "cut_off": {"type": _utc_time, "help": "the time for which the feeds are built"},
    "feed": {"choices": list(CSV_FEEDS)},
    "files": {"help": "a text file, or a folder of them"},
    "delivery": {
        "type": int,
        "help": "the files' serial number; sending one again adds nothing",
    },
    "user_ids": {"type": int, "nargs": "+"},
    "name": {
        "help": "a function of kithnet.queries, such as structure.louvain_communities"
    },
    "tables": {"help": "a folder of Parquet tables"},
}

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arguments
        return job

    return register


def _get_configured_database(workspace: Workspace) -> Database:
    return Database(workspace.spark.conf.get(URL_SETTING))


@_register_command("init")
def _init(workspace: Workspace, _: Namespace) -> None:
    """Create the events folder and the treatment arm's initial weights."""
    workspace.create()


@_register_command(
    "generate", "--users", "--connections", "--posts", "--seed", "--as-of"
)
def _generate(workspace: Workspace, args: Namespace) -> None:
    """Overwrite the raw files with a synthetic network."""
    ingest.generate_users(workspace, args.users, args.seed)
    ingest.generate_connections(workspace, args.users, args.connections, args.seed)
    ingest.generate_posts(workspace, args.users, args.posts, args.as_of, args.seed)


@_register_command("metrics", "--as-of")
def _metrics(workspace: Workspace, args: Namespace) -> None:
    """Publish each user's activity features."""
    scoring.publish_user_metrics(workspace, args.as_of.date())


@_register_command("influence", "--iterations", "--damping")
def _influence(workspace: Workspace, args: Namespace) -> None:
    """Publish directed PageRank scores."""
    scoring.publish_influence(workspace, args.iterations, args.damping)


@_register_command("undirected-influence", "--database")
def _undirected_influence(workspace: Workspace, args: Namespace) -> None:
    """Append converged undirected PageRank to the influence scores."""
    scoring.publish_undirected_influence(
        workspace, _get_configured_database(workspace) if args.database else None
    )


@_register_command("recommend")
def _recommend(workspace: Workspace, _: Namespace) -> None:
    """Publish PageRank scores and all friend-of-friend recommendations."""
    scoring.publish_recommendations(workspace)


@_register_command("tune", "--trials", "--seed")
def _tune(workspace: Workspace, args: Namespace) -> None:
    """Run a random search over weight vectors and save the best for the control arm."""
    tuning.tune(workspace, random_trials(args.trials, args.seed)).show(args.trials)


@_register_command("tune-feed", "tables", "cut_off", "--decays")
def _tune_feed(workspace: Workspace, args: Namespace) -> None:
    """Backtest each feed decay constant against the week after the cutoff."""
    dataset = Dataset(workspace.spark, args.tables)
    edges = directed_edges(dataset["connections"])
    trials = tune_decay(
        edges, dataset["posts"], dataset["post_interactions"], args.cut_off, args.decays
    )
    write_snapshot(trials, workspace.output_path("feed_tuning")).show(len(args.decays))


@_register_command("evaluate", "--as-of")
def _evaluate(workspace: Workspace, args: Namespace) -> None:
    """Evaluate both arms on held-out connections and record the result."""
    tuning.evaluate(workspace, args.as_of).show()


@_register_command("load")
def _load(workspace: Workspace, _: Namespace) -> None:
    """Upsert the published scores and recommendations into the serving tables."""
    loading.load_serving_tables(workspace)


@_register_command("cache", "--stale-only")
def _cache(workspace: Workspace, args: Namespace) -> None:
    """Export each user's top five recommendations as cache entries."""
    if args.stale_only:
        loading.sync_cache(workspace)
    else:
        loading.export_cache(
            workspace.store().read(tables.RECOMMENDATIONS), workspace.output_path(CACHE)
        )


@_register_command("database")
def _export_to_database(workspace: Workspace, _: Namespace) -> None:
    """Export the serving tables and the engagement log to the SQL database at spark.kithnet.jdbcUrl."""
    loading.publish_to_database(
        workspace.store().snapshot(), _get_configured_database(workspace)
    )


@_register_command("purge", "--as-of")
def _purge(workspace: Workspace, args: Namespace) -> None:
    """Delete recommendations for self-pairs, closed accounts and already connected pairs; mark their lists stale."""
    users = workspace.read_raw("users")
    connections = workspace.read_raw("connections")
    loading.purge_recommendations(workspace, users, connections, args.as_of).groupBy(
        "verdict"
    ).count().show()


@_register_command("unused")
def _list_unused_folders(workspace: Workspace, _: Namespace) -> None:
    """Print the profile and recommendation table folders that the latest version doesn't reference."""
    for table in (tables.PROFILES, tables.RECOMMENDATIONS):
        for folder in workspace.store().unused_folders(table):
            print(folder)


@_register_command("refresh", "--as-of")
def _refresh(workspace: Workspace, args: Namespace) -> None:
    """Run metrics, recommend, load and cache."""
    refresh(workspace, args.as_of.date())


@_register_command("release", "--as-of", "--trials", "--seed")
def _release(workspace: Workspace, args: Namespace) -> None:
    """Run tune, refresh and evaluate."""
    release(workspace, args.as_of, random_trials(args.trials, args.seed)).show(
        vertical=True
    )


@_register_command("live", "--interval", "--daily")
def _live(workspace: Workspace, args: Namespace) -> None:
    """Apply new connections from the events folder to the serving tables."""
    service.start_live_updates(workspace, args.interval, args.daily).awaitTermination()


@_register_command("load-csv", "feed", "files")
def _load_csv(workspace: Workspace, args: Namespace) -> None:
    """Parse incoming CSV files into a typed table and quarantine invalid rows."""
    lines = read_lines(workspace.spark, args.files, args.feed)
    report = ingest.load_csv_feed(
        lines, CSV_FEEDS[args.feed], workspace.output_path(f"loaded_{args.feed}")
    )
    report.groupBy("status").count().show()


@_register_command("ingest-edges", "files", "delivery", "--as-of")
def _ingest_edges(workspace: Workspace, args: Namespace) -> None:
    """Add JSON connection requests to the history and the events folder."""
    ingest.ingest_edges(
        workspace,
        read_lines(workspace.spark, args.files, "edges"),
        args.as_of,
        args.delivery,
    )


@_register_command("serve-requests", "files", "delivery", "--as-of")
def _serve_requests(workspace: Workspace, args: Namespace) -> None:
    """Run ingest-edges and live, and publish the lists that users are then served."""
    lines = read_lines(workspace.spark, args.files, "edges")
    recommendations = service.serve_requests(
        workspace, lines, args.as_of, args.delivery
    )
    write_snapshot(recommendations, workspace.output_path("served_lists"))


@_register_command("log-engagements", "files", "delivery", "--as-of")
def _log_engagements(workspace: Workspace, args: Namespace) -> None:
    """Append JSON impression and click requests to the engagement log."""
    lines = read_lines(workspace.spark, args.files, "engagements")
    ingest.append_engagements(workspace.store(), lines, args.as_of, args.delivery)


@_register_command("ab-report", "--database")
def _ab_report(workspace: Workspace, args: Namespace) -> None:
    """Print each arm's click-through rate."""
    if args.database:
        report_from_database(workspace.spark, _get_configured_database(workspace))
    else:
        report_experiment(workspace.spark, workspace.serving)


@_register_command("top-influencers", "--limit")
def _top_influencers(workspace: Workspace, args: Namespace) -> None:
    """Print the most influential accounts in the serving tables."""
    serving.leaderboard(workspace.store().read(tables.PROFILES), args.limit).show(
        args.limit
    )


@_register_command("recommendations", "user_ids", "--limit")
def _recommendations(workspace: Workspace, args: Namespace) -> None:
    """Print the recommendations served to the given users."""
    serving_tables = map(
        workspace.store().snapshot().read, [tables.RECOMMENDATIONS, tables.PROFILES]
    )
    recommendations = serving.get_served_recommendations(
        *serving_tables, args.user_ids, args.limit
    )
    recommendations.orderBy("user_id", "list_position").show(
        len(args.user_ids) * args.limit
    )


@_register_command("query", "name", "tables")
def _query(workspace: Workspace, args: Namespace) -> None:
    """Run an analysis over a folder of Parquet tables and write its result to the output folder."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(import_module(f"kithnet.queries.{module_name}"), function_name)
    write_snapshot(
        query(workspace.spark, args.tables), workspace.output_path(function_name)
    ).show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kithnet", description="Social graph analytics on Spark."
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the folder that holds all those not placed elsewhere",
    )
    for folder, description in FOLDERS.items():
        parser.add_argument(
            f"--{folder}", help=f"{description} (default: ROOT/{folder})"
        )
    multiline_help = "whether text in the raw files holds line breaks (default: find out, with an extra scan)"
    parser.add_argument(
        "--multiline", action=BooleanOptionalAction, help=multiline_help
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kithnet").setLevel(logging.INFO)
    folders = {folder: getattr(args, folder) for folder in FOLDERS}
    args.job(
        Workspace.under(build_session(), args.root, args.multiline, **folders), args
    )
