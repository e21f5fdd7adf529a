"""The command line: one subcommand for each job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from longstop.catalog import QUERIES
from longstop.drops.merge import Amendments
from longstop.feed.balls import load_feed_and_sheets
from longstop.models import winner
from longstop.models.learning import load_model
from longstop.plans.adopt import import_tables
from longstop.plans.backfill import run_backfill
from longstop.plans.chain import run_pipeline
from longstop.plans.features import (
    FeaturePaths,
    report_lines,
    run_features,
    run_validation,
)
from longstop.plans.ingest import compact_files, run_feed_ingest, run_ingest
from longstop.quality.inspection import count_table_rows
from longstop.session import get_session
from longstop.sources.match_files import read_drops
from longstop.sources.storage import materialize, scratch_scope
from longstop.sources.tables import read_table, save
from longstop.streaming.files import ingest_arrivals

_RAW_HELP = "a flat folder of *.csv match files, or a *.parquet table of such files"


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw match files into the deliveries, matches and rejects tables."""
    _print_counts(
        spark, run_ingest(spark, args.raw, args.output_dir, args.corrected)._asdict()
    )


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the match, innings and player feature tables."""
    _print_counts(spark, run_features(spark, args.input_dir, args.output_dir)._asdict())


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored feature tables. A failed check is printed and does not fail the run."""
    print(
        *report_lines(run_validation(spark, FeaturePaths.under(args.input_dir))),
        sep="\n",
    )


def chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, build features and validate, skipping the stages that are up to date."""
    print(
        *report_lines(run_pipeline(spark, args.raw, args.output_dir, args.corrected)),
        sep="\n",
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a folder of match files as one table, which is far cheaper to list and read."""
    compact_files(spark, args.raw, args.output_dir)


def feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw match files into the feed's tables, for the scorecards, standings, ratings and models."""
    run_feed_ingest(spark, args.raw, args.output_dir)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert base tables that pandas or another tool wrote."""
    import_tables(spark, args.input_dir, args.output_dir)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the match files that have landed since the last run, or keep doing so."""
    ingest_arrivals(spark, args.raw, args.output_dir, args.every, args.corrected)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a table of new, corrected and withdrawn files as amendments to the archive."""
    print(
        "revision:",
        Amendments(spark, args.amendments_dir).merge(
            read_drops(spark, args.drops), args.corrected
        ),
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archive with its amendments as new base tables."""
    Amendments(spark, args.amendments_dir).publish(args.input_dir, args.output_dir)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the innings features of the years that are not finished yet, or rebuild chosen years."""
    print(
        "years written:",
        *run_backfill(
            spark, args.input_dir, args.output_dir, args.years, args.stop_after
        ),
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a new version of the winner model, learned from all results so far."""
    fixtures = materialize(
        winner.winner_features(*load_feed_and_sheets(spark, args.data_dir)),
        "winner-features",
    )
    print(winner.train_on_all_results(fixtures, args.models_dir))


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the fixtures not yet played with a stored winner model."""
    model = load_model(spark, winner.WINNER_TASK, args.models_dir, args.version)
    balls, sheets = load_feed_and_sheets(spark, args.data_dir)
    predictions = winner.predict_unplayed(
        model, winner.winner_features(balls, sheets), sheets
    )
    save(predictions, args.output_dir, "predictions").show(truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder and show its first rows. With an output folder, also store its result."""
    run = QUERIES[args.name]
    options = {
        name: getattr(args, name)
        for name in list(inspect.signature(run).parameters)[2:]
    }
    result = run(spark, args.data_dir, **options)
    if args.output_dir:
        result = save(result, args.output_dir, args.name)
    result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="longstop", description="Ball-by-ball cricket analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, parses: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name, help=_RAW_HELP if name == "raw" else None)
        if parses:
            sub.add_argument(
                "--corrected",
                action="store_true",
                help="don't count extras as wickets, and let only a method record set the rain flag",
            )
        return sub

    every = {
        "metavar": "INTERVAL",
        "help": 'keep a stream running, with a batch every, say, "30 seconds"',
    }
    command(ingest, "raw", "output_dir", parses=True)
    command(features, "input_dir").add_argument(
        "output_dir", nargs="?", help="by default the input folder"
    )
    command(validate, "input_dir")
    command(chain, "raw", "output_dir", parses=True)
    command(pack, "raw", "output_dir")
    command(feed, "raw", "output_dir")
    command(adopt, "input_dir", "output_dir")
    command(watch, "raw", "output_dir", parses=True).add_argument("--every", **every)
    command(merge, "drops", "amendments_dir", parses=True)
    command(publish, "input_dir", "amendments_dir", "output_dir")
    by_year = command(backfill, "input_dir", "output_dir")
    by_year.add_argument(
        "--years",
        type=int,
        nargs="+",
        help="rebuild just these; 0 holds the undated matches",
    )
    by_year.add_argument(
        "--stop-after", type=int, metavar="N", help="end the run after N years"
    )
    command(train, "data_dir", "models_dir")
    command(predict, "data_dir", "models_dir", "output_dir").add_argument(
        "--version", type=int
    )
    named = command(query)
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    named.add_argument("data_dir")
    named.add_argument("output_dir", nargs="?")
    named.add_argument("--every", **every)
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(arguments)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name:32} {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("longstop").setLevel(logging.INFO)
    spark = get_session()
    with scratch_scope(spark):
        args.run(spark, args)


def _print_counts(spark: SparkSession, paths: dict[str, str]) -> None:
    for row in count_table_rows(
        {name: read_table(spark, path) for name, path in paths.items()}
    ).collect():
        print(f"{row.table_name}: {row.row_count} rows in {paths[row.table_name]}")
