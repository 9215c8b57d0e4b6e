"""Launch streaming jobs that build on the batch outputs under an output root."""

from dataclasses import replace

from starsift.jobs.merge import get_history_length_cap, get_history_fingerprint
from starsift.jobs.outputs import RATING_PREDICTIONS, OutputRoot
from starsift.operators.users import user_profiles
from starsift.sources.landing import stream_lines
from starsift.sources.tables import write_table
from starsift.streaming import tables
from starsift.streaming.feeds import FILES_PER_BATCH, stream_arrivals
from starsift.streaming.sinks import StreamOptions, estimate_state_partitions
from starsift.streaming.tables import LiveTable

STREAMS = (
    "clean",
    "monthly-stats",
    "user-profiles",
    "daily-volume",
    "latest",
    "predictions",
)


def start_stream(
    name: str,
    source_dir: str,
    root: OutputRoot,
    files_per_batch: int = FILES_PER_BATCH,
    options: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Start or resume the stream that updates ``<root>/streams/<name>`` from ``source_dir``."""
    spark = root.spark
    path = root.table_path(f"streams/{name}")
    if name == "clean":
        lines_df = stream_lines(spark, source_dir, files_per_batch)
        return tables.append_cleaned_reviews(
            lines_df, get_history_length_cap(root.cleaned()), path, options
        )

    arrivals_df = stream_arrivals(spark, source_dir, files_per_batch)
    if options.state_partitions is None:
        # Include the historical data in the estimate, since a new source may grow just as large.
        num_partitions = estimate_state_partitions(
            spark, source_dir, root.cleaned().path
        )
        options = replace(options, state_partitions=num_partitions)
    match name:
        case "monthly-stats":
            return tables.track_monthly_stats(arrivals_df, path, options)
        case "daily-volume":
            return tables.track_daily_volume(
                arrivals_df, path, f"{path}-set-aside", options
            )
        case "latest":
            return tables.track_latest_reviews(arrivals_df, path, options)
        case "predictions":
            model = root.model(RATING_PREDICTIONS)
            return tables.append_predictions(arrivals_df, model, path, options)
        case "user-profiles":
            history_path = _materialize_history_profiles(root, f"{path}-history")
            length_cap = get_history_length_cap(root.cleaned())
            return tables.track_user_profiles(
                arrivals_df, history_path, length_cap, path, options
            )
    raise ValueError(f"Unknown stream {name!r}; choose from {list(STREAMS)}")


def _materialize_history_profiles(root: OutputRoot, path: str) -> str:
    """Write the historical user profiles once and return their path.

    The profiles seed the streaming state, so this raises if the history has since changed.
    """
    fingerprint_path = f"{path}/_origin"
    fingerprint = get_history_fingerprint(root)
    stored_fingerprint = root.files.read_text(fingerprint_path)
    if not stored_fingerprint:
        write_table(user_profiles(root.cleaned().read(version=0)), path)
        root.files.write_text(fingerprint_path, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"The history was cleaned again after {path} was taken from it;"
            " move that folder and the stream's table away to start afresh"
        )
    return path
