"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs import (
    clean,
    explore,
    forecast,
    merge,
    outputs,
    rating,
    segments,
    view,
)
from starsift.jobs.outputs import OutputRoot
from starsift.jobs.run_all import MODEL_JOBS, STAGES, run_all
from starsift.models.forecast import (
    DEFAULT_MAX_DEPTH,
    DEPTH_GRID,
    TREE_GRID,
    DEFAULT_NUM_TREES,
)
from starsift.models.rating import NUM_TREES as RATING_TREES
from starsift.models.rating import predict_stars
from starsift.models.segments import SEGMENT_COUNTS
from starsift.models.training import PARALLEL_FITS
from starsift.operators.cleaning import CAP_QUANTILE, clean_with_cap
from starsift.operators.drift import distribution_drift
from starsift.operators.quality import infer_fields, validate_reviews
from starsift.operators.rows import asc_nulls_last
from starsift.operators.terms import TermRules
from starsift.plans.catalog import named_queries
from starsift.schema import ARRIVAL_SCHEMA
from starsift.sources.dataset import read_stop_words
from starsift.sources.json_lines import parse_lines
from starsift.sources.keyed_table import COMPACTION_RATIO, KeyedTable
from starsift.sources.landing import (
    land_lines,
    list_landed,
    read_lines,
    read_source_files,
)
from starsift.sources.tables import rebalance, write_table
from starsift.streaming.feeds import FILES_PER_BATCH
from starsift.streaming.launch import STREAMS, start_stream
from starsift.streaming.sinks import StreamOptions

PAGE_ROWS = 1000
PREVIEW_ROWS = 20
VIEW_FUNCTIONS = {
    "ratings": view.view_ratings,
    "segments": view.view_segments,
    "forecasts": view.view_forecasts,
}

# Argument definitions shared across subcommands.
ARGUMENTS = {
    "inputs": dict(
        nargs="+", help="JSON Lines files, folders of them or a landing folder"
    ),
    "landing": dict(help="the landing folder"),
    "output": dict(help="the Parquet table to write"),
    "root": dict(help="the folder that holds all tables, models and reports"),
    "arrivals": dict(help="a Parquet table of newly delivered reviews"),
    "feed": dict(
        help="the folder to watch: JSON Lines for 'clean', else Parquet arrivals"
    ),
    "result": dict(choices=list(VIEW_FUNCTIONS), help="the kind of table"),
    "table": dict(help="a table that a job or a stream stored"),
    "stream": dict(choices=STREAMS, help="the table to keep current"),
    "query": dict(
        choices=list(named_queries()), metavar="query", help="one of: %(choices)s"
    ),
    "data_dir": dict(help="the folder of input tables"),
    "--input": dict(nargs="+", help="the raw files to land"),
    "--output": dict(
        help="store the result as this Parquet table instead of showing it"
    ),
    "--report": dict(
        help="store the report as Parquet in this folder, and show only a preview"
    ),
    "--stages": dict(
        nargs="+", choices=STAGES, default=STAGES, help="by default all of them"
    ),
    "--force": dict(action="store_true", help="also run stages that are up to date"),
    "--skip-landed": dict(
        action="store_true", help="leave out landed files instead of failing"
    ),
    "--cap-share": dict(
        type=float, default=CAP_QUANTILE, help="quantile at which lengths are capped"
    ),
    "--relative-error": dict(
        type=float, default=0.0, help="rank error allowed for the cap"
    ),
    "--partitions": dict(
        type=int, help="number of files to write; by default set by size"
    ),
    "--stop-words": dict(
        help="a Parquet table with a 'word' column; by default English ones"
    ),
    "--fraction": dict(
        type=float, default=1.0, help="share of reviews for the rating model"
    ),
    "--vocabulary-sizes": dict(
        type=int, nargs="+", help="vocabulary sizes to choose from"
    ),
    "--tree-counts": dict(type=int, nargs="+", help="forest sizes to choose from"),
    "--rating-tree-counts": dict(
        type=int,
        nargs="+",
        default=[RATING_TREES],
        help="rating forest sizes to choose from",
    ),
    "--depths": dict(
        type=int, nargs="+", default=DEPTH_GRID, help="tree depths to choose from"
    ),
    "--trees": dict(type=int, default=DEFAULT_NUM_TREES, help="number of trees"),
    "--depth": dict(type=int, default=DEFAULT_MAX_DEPTH, help="depth of the trees"),
    "--by-time": dict(
        action="store_true", help="hold out the latest months, not random ones"
    ),
    "--segment-counts": dict(
        type=int, nargs="+", default=SEGMENT_COUNTS, help="values of k"
    ),
    "--scaled": dict(action="store_true", help="segment on standardised features"),
    "--parallelism": dict(
        type=int, help="most models that are fitted at the same time"
    ),
    "--compact-share": dict(
        type=float,
        default=COMPACTION_RATIO,
        help="share of changes at which a table is rewritten",
    ),
    "--interval": dict(
        help="time between batches, such as '1 minute'; else catch up and stop"
    ),
    "--files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="most files in a batch"
    ),
    "--rows": dict(type=int, default=view.VIEW_ROWS, help="number of rows to show"),
    "--seed": dict(
        type=int, default=DEFAULT_SEED, help="seed of samples, splits and fits"
    ),
}

CLEANING_ARGS = ("--cap-share", "--relative-error", "--partitions")
SEARCH_ARGS = ("--seed", "--parallelism")

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("starsift").getOrCreate()
    args.run(spark, args)


def register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    """Register a function as the subcommand ``name``, using its docstring as the help text."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = (handler, arg_names)
        return handler

    return decorator


@register_command(
    "run",
    "root",
    "--input",
    "--stages",
    "--force",
    *CLEANING_ARGS,
    "--stop-words",
    "--fraction",
    "--vocabulary-sizes",
    "--rating-tree-counts",
    "--segment-counts",
    "--trees",
    "--depth",
    "--tree-counts",
    "--depths",
    *SEARCH_ARGS,
)
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all or some stages, from raw files to models; a restart resumes."""
    lines = read_source_files(spark, args.input) if args.input else None
    settings = {
        "clean": {
            "cap_share": args.cap_share,
            "relative_error": args.relative_error,
            "partitions": args.partitions,
        },
        "ratings": {
            "rules": _load_term_rules(spark, args),
            "fraction": args.fraction,
            "vocabulary_sizes": args.vocabulary_sizes,
            "tree_counts": args.rating_tree_counts,
        },
        "segments": {"segment_counts": args.segment_counts},
        "forecast": {"num_trees": args.trees, "max_depth": args.depth},
        "forecast-tuned": {
            "tree_counts": args.tree_counts or TREE_GRID,
            "depths": args.depths,
        },
    }
    for stage in MODEL_JOBS:
        settings[stage]["seed"] = args.seed
    parallelism = args.parallelism or len(MODEL_JOBS) * PARALLEL_FITS
    _show(
        run_all(
            lines,
            OutputRoot(spark, args.root),
            args.stages,
            settings,
            parallelism,
            args.force,
        )
    )


@register_command("land", "inputs", "landing", "--skip-landed", "--report")
def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store raw files unchanged in a landing folder and list it."""
    land_lines(read_source_files(spark, args.inputs), args.landing, args.skip_landed)
    _write_or_show_report(list_landed(spark, args.landing), args.report, "file_name")


@register_command("check", "inputs", "--report")
def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the fields and types that raw files hold, and how many reviews break each rule."""
    lines = read_lines(spark, args.inputs)
    _write_or_show_report(
        infer_fields(lines), args.report and f"{args.report}/fields", "field"
    )
    violations = validate_reviews(parse_lines(lines))
    _write_or_show_report(
        violations, args.report and f"{args.report}/rules", "rule_name"
    )


@register_command("audit", "inputs", "output", "--report")
def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count what cleaning keeps and drops per file, and store the rejected lines."""
    audit = clean.audit_files(read_lines(spark, args.inputs), args.output)
    _write_or_show_report(audit, args.report, "file_name")


@register_command("clean", "inputs", "output", *CLEANING_ARGS)
def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw files into a Parquet table; the model jobs expect it at <root>/cleaned."""
    clean.clean_files(
        spark,
        args.inputs,
        args.output,
        args.cap_share,
        args.relative_error,
        args.partitions,
    )


@register_command("explore", "inputs", "root")
def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise raw files: moments, reviews per year and reviews per stars."""
    _show_all(explore.explore_files(args.inputs, OutputRoot(spark, args.root)))


@register_command("profile", "inputs", "root")
def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile raw files: missing values, quartiles and a histogram of word counts."""
    _show_all(explore.profile_files(args.inputs, OutputRoot(spark, args.root)))


@register_command(
    "ratings",
    "root",
    "--stop-words",
    "--fraction",
    "--vocabulary-sizes",
    "--tree-counts",
    *SEARCH_ARGS,
)
def _ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn stars from text; store the model and the held-out predictions."""
    root = OutputRoot(spark, args.root)
    rules = _load_term_rules(spark, args)
    tree_counts = args.tree_counts or [RATING_TREES]
    vocab_sizes = args.vocabulary_sizes
    rating.predict_ratings(
        root,
        rules,
        args.fraction,
        vocab_sizes,
        tree_counts,
        *_get_search_settings(args),
    )


@register_command("segments", "root", "--segment-counts", "--scaled", *SEARCH_ARGS)
def _segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Segment all users; store the model and the assignments."""
    root = OutputRoot(spark, args.root)
    segments.segment_users(
        root, args.segment_counts, args.scaled, *_get_search_settings(args)
    )


@register_command("forecast", "root", "--trees", "--depth", "--by-time", "--seed")
def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn monthly business ratings; store the model and the held-out predictions."""
    job = forecast.backtest_by_time if args.by_time else forecast.forecast_ratings
    job(OutputRoot(spark, args.root), args.trees, args.depth, args.seed)


@register_command("forecast-tuned", "root", "--tree-counts", "--depths", *SEARCH_ARGS)
def _forecast_tuned(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast with the best forest of a grid; store the model and the held-out predictions."""
    root = OutputRoot(spark, args.root)
    tree_counts = args.tree_counts or TREE_GRID
    forecast.forecast_ratings_tuned(
        root, tree_counts, args.depths, *_get_search_settings(args)
    )


@register_command("forecast-next", "root", "output", "--trees", "--depth", "--seed")
def _forecast_next(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the month after each business's latest one."""
    reviews = OutputRoot(spark, args.root).cleaned().read()
    forecasts = forecast.forecast_next_month(reviews, args.trees, args.depth, args.seed)
    write_table(forecasts, args.output)


@register_command("score", "root", "arrivals", "output")
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the stars of new reviews with the saved rating model."""
    model = OutputRoot(spark, args.root).model(outputs.RATING_PREDICTIONS)
    write_table(predict_stars(model, _read_arrivals(spark, args)), args.output)


@register_command("assign", "root", "arrivals", "output", "--scaled")
def _assign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Place the users of new reviews with the saved segment model."""
    root = OutputRoot(spark, args.root)
    arrivals = _read_arrivals(spark, args)
    write_table(segments.assign_active_users(root, arrivals, args.scaled), args.output)


@register_command("drift", "root", "arrivals", "--report")
def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how far new reviews have moved from the cleaned history."""
    cleaned_table = OutputRoot(spark, args.root).cleaned()
    recent_df = clean_with_cap(
        _read_arrivals(spark, args), merge.get_history_length_cap(cleaned_table)
    )
    drift_df = distribution_drift(cleaned_table.read(version=0), recent_df)
    _write_or_show_report(drift_df, args.report, "field", "up_to")


@register_command("merge", "root", "arrivals", "--compact-share")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and edited reviews into the cleaned table, and refresh the monthly tables."""
    root = OutputRoot(spark, args.root)
    merge.merge_arrivals(root.cleaned(), _read_arrivals(spark, args))
    _show(merge.refresh_monthly_tables(root).groupBy("row_status").count())
    merge.compact_tables(root, args.compact_share)


@register_command("stream", "stream", "feed", "root", "--interval", "--files-per-batch")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table under <root>/streams current from a growing folder."""
    root = OutputRoot(spark, args.root)
    options = StreamOptions(interval=args.interval)
    _preview(
        start_stream(
            args.stream, args.feed, root, args.files_per_batch, options
        ).finish()
    )


@register_command("export", "table", "output", "--partitions")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the current rows of a merged or streamed table to a new plain Parquet table."""
    rebalance(KeyedTable.open(spark, args.table).read(), args.partitions).write.parquet(
        args.output
    )


@register_command("view", "result", "table", "--rows")
def _view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a stored result table."""
    _preview(VIEW_FUNCTIONS[args.result](spark, args.table, args.rows), args.rows)


@register_command("query", "query", "data_dir", "--output", "--rows")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = named_queries()[args.query](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        _preview(result, args.rows)


def _load_term_rules(spark: SparkSession, args: argparse.Namespace) -> TermRules:
    return TermRules(
        read_stop_words(spark, args.stop_words) if args.stop_words else None
    )


def _read_arrivals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(args.arrivals)


def _get_search_settings(args: argparse.Namespace) -> tuple[int, int]:
    return args.seed, args.parallelism or PARALLEL_FITS


def _write_or_show_report(df: DataFrame, path: str | None, *sort_cols: str) -> None:
    """Write the report to ``path`` and preview it, or print it in full if no path is given."""
    if path:
        _preview(write_table(df, path).orderBy(*asc_nulls_last(*sort_cols)))
        print(f"All rows are in {path}")
    else:
        _show(df.orderBy(*asc_nulls_last(*sort_cols)))


def _preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    df.show(num_rows, truncate=False)


def _show(df: DataFrame) -> None:
    """Print all rows in pages, fetching one partition at a time."""
    rows = df.toLocalIterator()
    while page := list(islice(rows, PAGE_ROWS)):
        lines = [
            df.columns,
            *[["NULL" if v is None else str(v) for v in row] for row in page],
        ]
        widths = [max(map(len, column)) for column in zip(*lines)]
        for line in lines:
            print("  ".join(map(str.ljust, line, widths)).rstrip())
        print()


def _show_all(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        _show(df)
