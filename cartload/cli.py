"""The jobs as commands, for a scheduler or a shell. ``spark-submit`` decides where they run."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.catalogue import all_queries
from cartload.functions.batches import new_batch_id
from cartload.plans import (
    compact,
    daily,
    dimensions,
    ingest,
    publish,
    release,
    validate,
)
from cartload.plans.dashboard import Dashboard
from cartload.plans.profile import Profiler
from cartload.quality.proposals import propose_rules, evaluate_rules
from cartload.schemas import FACT_LINE, NESTED_ORDER, RESPONSE
from cartload.session import build_session
from cartload.sources.http import Fetcher
from cartload.sources.lake import Lake
from cartload.sources.run_files import read_line_files, read_payload_files
from cartload.sources.warehouse import read_table
from cartload.streaming import pairs, summaries, zones

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

MAX_DISPLAY_ROWS = 40

STREAMS = {
    job.__name__: job
    for job in (
        zones.payloads_to_fact,
        zones.incremental_validation,
        zones.distinct_lines,
        summaries.latest_orders,
        summaries.peak_times,
        summaries.product_totals,
        summaries.quality_windows,
        summaries.user_loyalty,
        pairs.product_pairs,
    )
}


def _load_or_fetch_responses(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load stored responses, or fetch new ones from the given URLs."""
    if arguments.responses:
        return spark.read.schema(RESPONSE).parquet(arguments.responses)
    if arguments.payloads:
        return read_payload_files(spark, arguments.payloads)
    batch_id = arguments.batch_id or new_batch_id()
    urls = (
        spark.read.text(arguments.urls)
        .select(F.trim("value").alias("url"))
        .filter("url <> ''")
    )
    endpoints = (
        urls.distinct()
        .repartition(arguments.tasks)
        .withColumn("batch_id", F.lit(batch_id))
    )
    return ingest.fetch_responses(endpoints, Lake(arguments.lake), Fetcher())


def _load_fact_table(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the fact table from a Parquet path if one is given, otherwise by table name."""
    if arguments.fact:
        return spark.read.schema(FACT_LINE).parquet(arguments.fact)
    if arguments.lake:
        return read_table(spark, arguments.table, Lake(arguments.lake).warehouse)
    return spark.table(arguments.table)


def _land(spark: SparkSession, arguments: Arguments) -> object:
    """Archive responses and land their lines in the raw zone."""
    lake = Lake(arguments.lake)
    return ingest.land_responses(
        _load_or_fetch_responses(spark, arguments), lake, arguments.strict
    )


def _validate(spark: SparkSession, arguments: Arguments) -> object:
    """Split the whole raw zone into the clean and the rejected zone."""
    lake = Lake(arguments.lake)
    raw = (
        compact.read_compacted(spark, lake)
        if arguments.compacted
        else lake.raw.read(spark)
    )
    return validate.validate_and_split(raw, lake)


def _publish(spark: SparkSession, arguments: Arguments) -> object:
    """Rebuild the fact table from the clean zone."""
    return publish.publish_fact(spark, Lake(arguments.lake), arguments.table)


def _refresh(spark: SparkSession, arguments: Arguments) -> object:
    """The daily job: land, validate and publish."""
    responses = _load_or_fetch_responses(spark, arguments)
    return daily.refresh_orders(
        responses, arguments.lake, arguments.table, strict=arguments.strict
    )


def _replay(spark: SparkSession, arguments: Arguments) -> object:
    """Land batches again from the archive, without calling the service."""
    return ingest.replay_batches(spark, Lake(arguments.lake), arguments.batches)


def _import(spark: SparkSession, arguments: Arguments) -> object:
    """Add lines that were kept as one Parquet file per run to the raw zone."""
    return ingest.import_raw_lines(
        read_line_files(spark, arguments.lines), Lake(arguments.lake)
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> object:
    """Land re-fetched, nested orders over their batches in the raw zone."""
    orders = spark.read.schema(NESTED_ORDER).parquet(arguments.orders)
    return ingest.backfill_batches(orders, Lake(arguments.lake))


def _compact(spark: SparkSession, arguments: Arguments) -> object:
    """Copy the raw zone into monthly folders of few files."""
    lake = Lake(arguments.lake)
    return compact.monthly_summary(compact.compact_by_month(lake.raw.read(spark), lake))


def _repair(spark: SparkSession, arguments: Arguments) -> object:
    """Save the rejected lines that are clean once product attributes are filled in."""
    lake = Lake(arguments.lake)
    return validate.repair_rejected(lake.raw.read(spark), lake)


def _release(spark: SparkSession, arguments: Arguments) -> object:
    """Move the quarantined lines that can be repaired into the fact table."""
    lake = Lake(arguments.lake)
    if arguments.rebuild:
        release.publish_with_quarantine(lake.raw.read(spark), lake, arguments.table)
    return release.release_repaired(spark, lake, arguments.table)


def _merge(spark: SparkSession, arguments: Arguments) -> object:
    """Merge batches of the raw zone into the fact table, replacing whole orders."""
    lake = Lake(arguments.lake)
    raw = lake.raw.read(spark, arguments.batches)
    return publish.upsert_fact(
        _load_fact_table(spark, arguments), raw, lake, arguments.table
    )


def _model(spark: SparkSession, arguments: Arguments) -> object:
    """Publish the fact table as keyed tables of orders, items, products, aisles and departments."""
    lake = Lake(arguments.lake)
    fact = read_table(spark, arguments.table, lake.warehouse)
    return dimensions.publish_model(fact, lake, arguments.database)


def _suggest(spark: SparkSession, arguments: Arguments) -> object:
    """Save the rules that the fact table suggests, and try them on the raw zone."""
    lake = Lake(arguments.lake)
    fact = read_table(spark, arguments.table, lake.warehouse)
    return evaluate_rules(
        propose_rules(fact, lake.folder("proposal")), lake.raw.read(spark)
    )


def _dashboard(spark: SparkSession, arguments: Arguments) -> object:
    """Save the eleven dashboard cards."""
    return Dashboard().refresh(_load_fact_table(spark, arguments), arguments.output)


def _profile(spark: SparkSession, arguments: Arguments) -> object:
    """Save the profile reports of any Parquet data as CSV."""
    numeric_options = (
        {"measured": None, "charted": None} if arguments.all_numbers else {}
    )
    profiler = Profiler(ignored=arguments.ignore, **numeric_options)
    return profiler.profile_folder(spark, arguments.input, arguments.output)


def _stream(spark: SparkSession, arguments: Arguments) -> object:
    """Bring a stream up to date with the raw zone or, for payloads, with the archive."""
    lake = Lake(arguments.lake)
    build_job = STREAMS[arguments.name]
    source = lake.archive if build_job is zones.payloads_to_fact else lake.raw
    job = build_job(source.stream(spark), lake.folder(f"streams/{arguments.name}"))
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    return job.catch_up()


def _query(spark: SparkSession, arguments: Arguments) -> object:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[arguments.name](spark, arguments.data)
    if not arguments.output:
        return result
    result.write.mode("errorifexists").parquet(arguments.output)
    return arguments.output


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    land = add_command("land", _land, "--lake")
    add_command("validate", _validate, "--lake").add_argument(
        "--compacted",
        action="store_true",
        help="read the raw zone as it was last compacted",
    )
    add_command("publish", _publish, "--lake", "--table")
    for subparser in (land, add_command("refresh", _refresh, "--lake", "--table")):
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument("--urls", help="text file with one endpoint per line")
        source.add_argument(
            "--responses", help="Parquet data of responses fetched elsewhere"
        )
        source.add_argument("--payloads", help="folder with one JSON document per run")
        subparser.add_argument(
            "--tasks", type=int, default=4, help="tasks that call the service"
        )
        subparser.add_argument(
            "--batch-id", help="pass a run's id to retry it; default: the time"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on an unusable response"
        )

    add_command("replay", _replay, "--lake").add_argument(
        "--batches", nargs="+", required=True
    )
    add_command("import", _import, "--lake", "--lines")
    add_command("backfill", _backfill, "--lake", "--orders")
    add_command("compact", _compact, "--lake")
    add_command("repair", _repair, "--lake")
    add_command("release", _release, "--lake", "--table").add_argument(
        "--rebuild",
        action="store_true",
        help="first publish both tables from the raw zone",
    )
    add_command("model", _model, "--lake", "--table", "--database")
    add_command("suggest", _suggest, "--lake", "--table")
    merge = add_command("merge", _merge, "--lake", "--table")
    merge.add_argument(
        "--batches", nargs="+", help="the batch ids to merge; default: all"
    )
    merge.add_argument(
        "--fact", help="start from this Parquet folder instead of the table"
    )

    dashboard = add_command("dashboard", _dashboard, "--output")
    source = dashboard.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="the fact table's name in the catalog")
    source.add_argument("--fact", help="the fact table's Parquet folder")
    dashboard.add_argument(
        "--lake", help="where to find the table if there is no metastore"
    )

    profile = add_command("profile", _profile, "--input", "--output")
    profile.add_argument(
        "--all-numbers", action="store_true", help="measure every numeric column"
    )
    profile.add_argument("--ignore", nargs="+", default=(), help="columns to leave out")

    stream = add_command("stream", _stream, "--lake")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = add_command("query", _query, "--data")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its counts or the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartload").setLevel(logging.INFO)
    result = arguments.run(
        SparkSession.getActiveSession() or build_session(), arguments
    )
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    else:
        print(result)
