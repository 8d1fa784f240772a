"""Find similar items and predict ratings. Inputs are Parquet tables or comma-separated files."""

from __future__ import annotations

import inspect
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from corated.functions.correlation import WEIGHT_FORMULAS
from corated.functions.measures import DEFAULT_THRESHOLD
from corated.functions.minhash import MinHash
from corated.jobs import predictions, rating_files, similar_items
from corated.operators.beam import BeamSearch
from corated.operators.cosine import DEFAULT_MIN_RECALL
from corated.operators.evaluation import pair_precision_recall
from corated.operators.factors import FactorSettings
from corated.operators.item_based import DEFAULT_NEIGHBOURS
from corated.queries.catalogue import get_all_queries
from corated.session import job_session
from corated.sources.readers import read_pairs, read_ratings
from corated.sources.tables import write_table
from corated.streaming.factors import maintain_factor_model
from corated.streaming.feeds import read_change_stream, read_text_stream
from corated.streaming.monitoring import predict_arrivals, track_daily_error
from corated.streaming.rating_files import load_arriving_files
from corated.streaming.ratings import maintain_item_means, maintain_ratings
from corated.streaming.similarity import maintain_signatures, maintain_similar_items

MAINTAINED_TABLES = {
    "ratings": maintain_ratings,
    "item-means": maintain_item_means,
    "signatures": maintain_signatures,
    "similar-items": maintain_similar_items,
    "factor-model": maintain_factor_model,
    "predictions": predict_arrivals,
    "daily-error": track_daily_error,
}


def jaccard(spark: SparkSession, args: Namespace) -> None:
    """Write the item pairs with similar audiences that MinHash banding finds."""
    similar_items.jaccard_job(
        spark,
        args.ratings,
        args.output,
        args.threshold,
        _build_minhash(args),
        args.single_file,
    )


def jaccard_from_files(spark: SparkSession, args: Namespace) -> None:
    """The same from a folder of raw files, passing over their bad lines."""
    search = similar_items.jaccard_job_from_files(
        spark,
        args.files,
        args.output,
        args.threshold,
        _build_minhash(args),
        args.single_file,
    )
    print(f"Bad lines {search.n_bad_lines}")


def cosine(spark: SparkSession, args: Namespace) -> None:
    """Write the item pairs whose audiences have a high cosine."""
    search = BeamSearch(args.bits, args.orderings, args.neighbours, args.seed)
    similar_items.cosine_job(
        spark,
        args.ratings,
        args.output,
        args.threshold,
        search,
        args.min_recall,
        args.single_file,
    )


def judge_pairs(spark: SparkSession, args: Namespace) -> None:
    """Print the precision and recall of one list of pairs against another."""
    pair_precision_recall(
        read_pairs(spark, args.found), read_pairs(spark, args.truth)
    ).show()


def user_based(spark: SparkSession, args: Namespace) -> None:
    """Predict the test ratings from the other raters of each item."""
    _run_prediction(
        spark,
        args,
        partial(predictions.user_based, weight=args.weight, k=args.neighbours),
    )


def item_based(spark: SparkSession, args: Namespace) -> None:
    """Predict the test ratings from each user's ratings of similar items."""
    method = partial(
        predictions.item_based,
        weight=args.weight,
        direction=args.direction,
        k=args.neighbours,
    )
    _run_prediction(spark, args, method)


def factor_model(spark: SparkSession, args: Namespace) -> None:
    """Predict the test ratings from a factor model."""
    settings = FactorSettings(args.rank, args.iterations, args.penalty, args.seed)
    _run_prediction(
        spark,
        args,
        partial(predictions.factor_model, rescale=not args.raw, settings=settings),
    )


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of rating files into a typed table."""
    (rating_files.load_accepted_files if args.strict else rating_files.load_files)(
        spark, args.files, args.output
    )


def follow_files(spark: SparkSession, args: Namespace) -> None:
    """Load the rating files that have landed in a folder since the last run, or keep watching it."""
    load_arriving_files(
        read_text_stream(spark, args.files), args.output, args.interval
    ).result()


def follow_changes(spark: SparkSession, args: Namespace) -> None:
    """Bring a maintained table up to date with the changes that have landed in a folder, or keep watching it."""
    history = read_ratings(spark, args.ratings)
    changes = read_change_stream(spark, args.changes)
    MAINTAINED_TABLES[args.table](
        history, changes, args.output, interval=args.interval
    ).result().show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    function = get_all_queries()[args.name]
    if "output" in inspect.signature(function).parameters:
        result = function(spark, args.data_dir, args.output)
    else:
        result = function(spark, args.data_dir)
        result = write_table(result, args.output) if args.output else result
    result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="corated", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *paths: str) -> Callable:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub.add_argument

    _add_banding_options(
        command(jaccard, "ratings", "output"), similar_items.JOB_MINHASH
    )
    _add_banding_options(command(jaccard_from_files, "files", "output"), MinHash())

    option = command(cosine, "ratings", "output")
    _add_pair_options(option)
    option(
        "--bits", type=int, default=BeamSearch.bits, help="length of a sign signature"
    )
    option(
        "--orderings",
        type=int,
        default=BeamSearch.orderings,
        help="number of bit orders to sort by",
    )
    option(
        "--neighbours",
        type=int,
        default=BeamSearch.neighbours,
        help="length of the window in each order",
    )
    option(
        "--min-recall",
        type=float,
        default=DEFAULT_MIN_RECALL,
        help="widen the window until it finds this share",
    )

    command(judge_pairs, "found", "truth")

    option = command(user_based, "ratings", "test", "output")
    _add_prediction_options(option)
    option(
        "--weight", choices=WEIGHT_FORMULAS, default="scaled", help="neighbour weight"
    )
    option("--neighbours", type=int, help="use only this many neighbours")

    option = command(item_based, "ratings", "test", "output")
    _add_prediction_options(option)
    option(
        "--weight", choices=WEIGHT_FORMULAS, default="scaled", help="neighbour weight"
    )
    option(
        "--neighbours",
        type=int,
        default=DEFAULT_NEIGHBOURS,
        help="use only this many neighbours",
    )
    option(
        "--direction",
        choices=["forward", "both"],
        default="forward",
        help="which way similarity links run",
    )

    option = command(factor_model, "ratings", "test", "output")
    _add_prediction_options(option)
    option(
        "--rank",
        type=int,
        default=FactorSettings.rank,
        help="factors per user and item",
    )
    option(
        "--iterations",
        type=int,
        default=FactorSettings.iterations,
        help="number of alternations",
    )
    option(
        "--penalty",
        type=float,
        default=FactorSettings.penalty,
        help="regularisation per rating",
    )
    option(
        "--seed",
        type=int,
        default=FactorSettings.seed,
        help="seed of the starting vectors",
    )
    option("--raw", action="store_true", help="do not stretch the scores to 0-5")

    command(load_files, "files", "output")(
        "--strict", action="store_true", help="load only faultless files"
    )
    command(follow_files, "files", "output")(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )

    option = command(follow_changes, "ratings", "changes", "output")
    option(
        "--table", choices=MAINTAINED_TABLES, default="ratings", help="what to maintain"
    )
    option("--interval", help="keep running, with a batch every '1 minute', say")

    option = command(query)
    option(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("data_dir")
    option("--output", help="where to keep what the query writes, or else its rows")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(job_session(args.command), args)


def _add_pair_options(option: Callable) -> None:
    option(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="least similarity of a pair",
    )
    option("--seed", type=int, default=1, help="seed of all random choices")
    option("--single-file", action="store_true", help="write one part file")


def _add_banding_options(option: Callable, defaults: MinHash) -> None:
    _add_pair_options(option)
    option(
        "--hashes", type=int, default=defaults.num_hashes, help="length of a signature"
    )
    option(
        "--bands",
        type=int,
        default=defaults.bands,
        help="number of bands that it is cut into",
    )
    option(
        "--family",
        choices=["classic", "seeded"],
        default=defaults.family,
        help="seeded suits large id spaces",
    )
    option(
        "--band-index",
        choices=["position", "first_match"],
        default=defaults.band_index,
        help="band numbering",
    )


def _add_prediction_options(option: Callable) -> None:
    option(
        "--swap-ids", action="store_true", help="write the smaller of the two ids first"
    )
    option("--single-file", action="store_true", help="write one part file")


def _build_minhash(args: Namespace) -> MinHash:
    return MinHash(args.hashes, args.bands, args.family, args.band_index, args.seed)


def _run_prediction(spark: SparkSession, args: Namespace, method: Callable) -> None:
    paths = args.ratings, args.test, args.output
    print(
        predictions.prediction_job(
            spark, method, *paths, args.swap_ids, args.single_file
        ).report_text(),
        end="",
    )
