"""Subcommands for the streaming jobs."""

from railhouse.cli.arguments import (
    SOURCE_ARGS,
    TOPIC_ARGS,
    Commands,
    argument,
    open_source,
    open_topic,
)
from railhouse.sources.tables import StarSchema
from railhouse.streaming import consumers, monitors, producers, totals, upserts
from railhouse.streaming.inputs import (
    CHANGE_SCHEMA,
    stream_parquet,
    stream_response_files,
    stream_responses,
)
from railhouse.streaming.runner import Run, build_batch_report, monitor_queries

COMMANDS = Commands()

RUN_ARGS = (
    argument(
        "--checkpoint",
        required=True,
        help="the folder that keeps the stream's progress",
    ),
    argument(
        "--interval",
        help="keep running at this pace, like '10 seconds' (default: run once)",
    ),
)
RESPONSE_ARGS = (
    argument(
        "responses", help="the folder that the arrival service's responses land in"
    ),
    argument(
        "--json-files",
        action="store_true",
        help="one JSON file per poll, not Parquet rows",
    ),
)
TABLE_ARG = argument("table", help="the folder of the stored table")

_UPSERTS = {
    "vehicle": upserts.upsert_by_vehicle,
    "direction": upserts.upsert_by_direction,
}
_MONITORS = {
    "feed-health": monitors.track_feed_health,
    "line-activity": monitors.track_line_activity,
    "train-runs": monitors.track_train_runs,
    "departure-boards": monitors.track_departure_boards,
    "unique-predictions": monitors.keep_unique_predictions,
}
_READERS = {
    "feed-health": monitors.read_feed_health,
    "line-activity": monitors.read_line_activity,
    "train-runs": monitors.read_train_runs,
    "departure-boards": monitors.read_departure_boards,
    "unique-predictions": monitors.read_unique_predictions,
    "unlisted-stops": monitors.read_unlisted_stops,
    "yearly-totals": totals.read_yearly_totals,
}


def _build_run_config(args) -> Run:
    return Run(args.checkpoint, args.interval)


def _read_response_stream(spark, args):
    return (stream_response_files if args.json_files else stream_responses)(
        spark, args.responses
    )


def _read_message_stream(spark, args):
    return open_topic(args).subscribe(spark)


@COMMANDS.add(
    *RESPONSE_ARGS,
    *TOPIC_ARGS,
    *RUN_ARGS,
    argument("--raw", action="store_true", help="keep all members"),
)
def publish(spark, args):
    """Publish predictions from landed API responses as keyed JSON messages."""
    start_query = (
        producers.forward_raw_arrivals if args.raw else producers.publish_arrivals
    )
    return build_batch_report(
        spark,
        monitor_queries(
            start_query(
                _read_response_stream(spark, args),
                open_topic(args),
                _build_run_config(args),
            )
        ),
    )


@COMMANDS.add(
    *TOPIC_ARGS, argument("archive", help="the folder of the CSV archive"), *RUN_ARGS
)
def archive(spark, args):
    """Decode topic messages and append them to a CSV archive exactly once."""
    query = consumers.archive_arrivals(
        _read_message_stream(spark, args), args.archive, _build_run_config(args)
    )
    return build_batch_report(spark, monitor_queries(query))


@COMMANDS.add(
    *TOPIC_ARGS, argument("archive", help="the folder of the CSV archive"), *RUN_ARGS
)
def archive_calls(spark, args):
    """Append topic messages to a CSV archive and list the train calls in the full archive."""
    return consumers.archive_and_find_calls(
        _read_message_stream(spark, args), args.archive, _build_run_config(args)
    )


@COMMANDS.add(
    *TOPIC_ARGS,
    TABLE_ARG,
    *RUN_ARGS,
    argument("--by", choices=_UPSERTS, default="vehicle"),
)
def upsert(spark, args):
    """Upsert predictions into a keyed table, with later messages taking precedence."""
    query = _UPSERTS[args.by](
        _read_message_stream(spark, args), args.table, _build_run_config(args)
    )
    return build_batch_report(spark, monitor_queries(query))


@COMMANDS.add(TABLE_ARG, argument("--limit", type=int, default=5))
def scan(spark, args):
    """Print the first rows of a keyed table and its row count."""
    return upserts.scan_keyed_table(spark, args.table, args.limit)


@COMMANDS.add(
    *RESPONSE_ARGS,
    *TOPIC_ARGS,
    TABLE_ARG,
    *RUN_ARGS,
    argument("--mode", choices=list(upserts.LiveMode), default=upserts.LiveMode.BOTH),
)
def live(spark, args):
    """Run the producer and consumer to load responses into the keyed table, then scan it."""
    responses_df = (
        None
        if args.mode == upserts.LiveMode.CONSUMER
        else _read_response_stream(spark, args)
    )
    topic = open_topic(args)
    return upserts.run_live_arrivals(
        spark, responses_df, topic, args.table, _build_run_config(args), args.mode
    )


@COMMANDS.add(
    *TOPIC_ARGS,
    TABLE_ARG,
    argument("rejects", help="the folder of the reject table"),
    *RUN_ARGS,
)
def split_messages(spark, args):
    """Write valid messages to a table and malformed ones, with a reason, to a reject table."""
    messages_df = _read_message_stream(spark, args)
    query = consumers.split_bad_messages(
        messages_df, args.table, args.rejects, _build_run_config(args)
    )
    return build_batch_report(spark, monitor_queries(query))


@COMMANDS.add(argument("subject", choices=_MONITORS), *TOPIC_ARGS, TABLE_ARG, *RUN_ARGS)
def monitor(spark, args):
    """Update a monitoring table from the live feed."""
    query = _MONITORS[args.subject](
        _read_message_stream(spark, args), args.table, _build_run_config(args)
    )
    return build_batch_report(spark, monitor_queries(query))


@COMMANDS.add(*TOPIC_ARGS, *SOURCE_ARGS, TABLE_ARG, *RUN_ARGS)
def unlisted_stops(spark, args):
    """Track stops that appear in the feed but are missing from the warehouse."""
    star = StarSchema(open_source(spark, args))
    query = monitors.track_unlisted_stops(
        _read_message_stream(spark, args), star, args.table, _build_run_config(args)
    )
    return build_batch_report(spark, monitor_queries(query))


@COMMANDS.add(
    argument("changes", help="the Parquet folder that versions of facts land in"),
    *SOURCE_ARGS,
    TABLE_ARG,
    *RUN_ARGS,
)
def yearly_totals(spark, args):
    """Maintain yearly ridership totals from a stream of fact inserts and updates."""
    changes_df = stream_parquet(spark, args.changes, CHANGE_SCHEMA)
    star = StarSchema(open_source(spark, args))
    monitor_queries(
        totals.track_yearly_totals(
            changes_df, star, args.table, _build_run_config(args)
        )
    )
    return totals.read_yearly_totals(spark, args.table)


@COMMANDS.add(argument("subject", choices=_READERS), TABLE_ARG)
def show_monitor(spark, args):
    """Print the current rows of a monitoring table."""
    return _READERS[args.subject](spark, args.table)
