"""Handlers for the CLI subcommands."""

import sys
from argparse import ArgumentError, Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saleslake.jobs import setup
from saleslake.jobs.bronze import (
    append_with_schema_evolution,
    archive_expired,
    merge_new_sales,
)
from saleslake.jobs.dashboard import (
    refresh_dashboard,
    refresh_from_gold,
    register_bronze,
    register_silver,
)
from saleslake.jobs.erasure import erase_clients
from saleslake.jobs.sales import publish_sales, upsert_directory
from saleslake.jobs.silver import backfill_silver, rebuild_silver, upsert_silver
from saleslake.operators.bronze import build_bronze_rows
from saleslake.operators.silver import (
    DEFAULT_WINDOW_CONFIG,
    WindowRules,
    reconcile_silver,
)
from saleslake.operators.timeliness import trace_message_lineage
from saleslake.plans.catalog import get_named_queries
from saleslake.sources.dataset import SalesDataset
from saleslake.sources.delta import DeltaTable
from saleslake.sources.locations import literal_pattern
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import Delivery, FileTable, MutableTable, TableError
from saleslake.sources.topics import JsonLinesTopic, KafkaTopic, ParquetTopic, Topic
from saleslake.streaming import live, runner, windows
from saleslake.streaming.chain import StreamingPipeline
from saleslake.streaming.follow_ups import start_follow_ups
from saleslake.streaming.gold import rebuild_gold, start_gold
from saleslake.streaming.ingest import start_bronze, start_quarantine
from saleslake.streaming.progress import recording_progress, read_stream_metrics

# Maximum row count accepted by DataFrame.show(). Used to print reports (one row per window or day) in full.
ALL_ROWS = 2**31 - 1


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed CLI options, with helpers to build the tables, topics and configs they specify."""

    spark: SparkSession
    options: Namespace

    def needed(self, option: str) -> str:
        """Return a conditionally required option, raising ``ArgumentError`` if it is missing."""
        if getattr(self.options, option) is None:
            raise ArgumentError(
                None, f"This command needs --{option.replace('_', '-')}."
            )
        return getattr(self.options, option)

    def table_at(self, path: str) -> MutableTable:
        """Return the table at ``path`` in the configured format."""
        return (DeltaTable if self.options.table_format == "delta" else ParquetTable)(
            self.spark, path
        )

    def table(self, option: str) -> MutableTable:
        """Return the table at the path given by ``option``."""
        return self.table_at(self.needed(option))

    def reported_table(self, option: str) -> MutableTable:
        """Return the table for ``option``, using Delta time travel if ``--version`` is set."""
        if self.options.version is None:
            return self.table(option)
        if self.options.table_format != "delta":
            raise ArgumentError(None, "Only Delta tables keep earlier versions.")
        return DeltaTable(self.spark, self.needed(option), self.options.version)

    def data(self) -> SalesDataset:
        """Return the input dataset in the ``--data`` directory."""
        return SalesDataset(self.spark, self.needed("data"))

    def topic(self) -> Topic:
        """Return the topic in the configured format."""
        fmt = self.options.topic_format
        name = self.options.topic
        source_options = dict(self.options.topic_option)
        if fmt == "kafka":
            return KafkaTopic(
                self.spark, self.needed("kafka_servers"), name, source_options
            )
        return (ParquetTopic if fmt == "parquet" else JsonLinesTopic)(
            self.spark, name, source_options
        )

    def trigger(self) -> runner.Trigger:
        """Return the configured streaming trigger."""
        if self.options.once:
            return runner.AVAILABLE_NOW_TRIGGER
        return (
            runner.every(self.options.every)
            if self.options.every
            else runner.PROCESSING_TIME_TRIGGER
        )

    def schedule(self) -> tuple[str, runner.Trigger]:
        """Return the checkpoint location and trigger required to start a stream."""
        return self.options.checkpoint, self.trigger()

    def rules(self, defaults: WindowRules = DEFAULT_WINDOW_CONFIG) -> WindowRules:
        """Return the window config with CLI overrides applied to ``defaults``."""
        overrides = {
            "length": self.options.window,
            "slide": self.options.slide,
            "lateness": self.options.lateness,
            "loyal_from": self.options.loyal_from,
            "max_lead": self.options.max_lead,
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Start appending ``stream_df`` to the output table, creating the table if needed."""
        output_table = self.table("output")
        output_table.ensure(stream_df.schema)
        return runner.start_append_stream(stream_df, output_table, *self.schedule())

    def deliver(self, result: DataFrame) -> None:
        """Write ``result`` to ``--output`` if set; otherwise print its first rows."""
        if self.options.output:
            FileTable.store(result, self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


COMMANDS: dict[str, tuple[Callable[[Run], None], tuple[str, ...]]] = {}

# Each entry starts a streaming query from the command context and a streaming Bronze DataFrame.
ANALYSIS_STREAMS: dict[str, Callable[[Run, DataFrame], StreamingQuery]] = {
    "deduplicated": lambda run, sales: run.append(
        windows.deduplicated_windows(sales, run.rules())
    ),
    "hourly-trend": lambda run, sales: run.append(
        windows.hourly_trend(sales, run.rules())
    ),
    "sliding-revenue": lambda run, sales: run.append(
        windows.sliding_revenue(sales, run.rules(windows.SLIDING_WINDOW_CONFIG))
    ),
    "sessions": lambda run, sales: run.append(
        windows.purchase_sessions(sales, rules=run.rules())
    ),
    "price-alerts": lambda run, sales: run.append(
        live.find_price_violations(sales, run.data().price_bands())
    ),
    "category-revenue": lambda run, sales: live.start_category_revenue(
        sales, run.data().product_table(), run.table("output"), *run.schedule()
    ),
    "one-time-buyers": lambda run, sales: live.start_one_time_buyers(
        sales, run.table("output"), *run.schedule()
    ),
    "follow-ups": lambda run, sales: start_follow_ups(
        sales,
        run.table_at(f"{run.options.checkpoint}/moments"),
        run.table("output"),
        *run.schedule(),
    ),
}


def command(*option_groups: str) -> Callable:
    """Register the decorated function as a subcommand that accepts the given option groups."""

    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, option_groups)
        return handler

    return register


@command("bronze", "silver", "layout")
def create_tables(run: Run) -> None:
    """Create empty Bronze and Silver tables with their schemas."""
    table_options = {
        name: getattr(run.options, name)
        for name in ("replace", "mergeable", "traceable")
    }
    setup.create_tables(run.table("bronze"), run.table("silver"), **table_options)


@command("data", "bronze")
def load(run: Run) -> None:
    """Idempotently append historical sales from a data directory to Bronze."""
    run.table("bronze").append(run.data().bronze(), Delivery(run.data().folder, 0))


@command("data", "topic")
def publish(run: Run) -> None:
    """Publish entered sales as JSON messages."""
    dataset = run.data()
    publish_sales(
        dataset.entered_sales(), dataset.clients(), dataset.products(), run.topic()
    )


@command("topic", "bronze", "checkpoint", "start", "trigger")
def ingest(run: Run) -> None:
    """Stream the topic into Bronze."""
    runner.run(
        start_bronze(
            run.topic(),
            run.table("bronze"),
            *run.schedule(),
            from_end=run.options.start == "latest",
        )
    )


@command("topic", "bronze", "output", "checkpoint", "trigger")
def quarantine(run: Run) -> None:
    """Stream valid sales from the topic into Bronze and invalid messages into a quarantine table."""
    runner.run(
        *start_quarantine(
            run.topic(), run.table("bronze"), run.table("output"), *run.schedule()
        )
    )


@command("bronze")
def status(run: Run) -> None:
    """Check that Bronze is readable and print its size and freshness."""
    setup.bronze_readiness(run.table("bronze")).show(truncate=False, vertical=True)


@command("bronze", "silver", "checkpoint", "window", "takeover", "trigger")
def silver(run: Run) -> None:
    """Wait for Bronze and stream it into Silver, recording metrics for each micro-batch."""
    bronze = run.table("bronze")
    setup.await_bronze(bronze, run.options.wait)
    with recording_progress(run.spark, run.options.checkpoint):
        runner.run(
            windows.start_silver(
                bronze,
                run.table("silver"),
                *run.schedule(),
                run.rules(),
                run.options.since,
            )
        )


@command("checkpoint", "result")
def progress(run: Run) -> None:
    """List a stream's micro-batch metrics, latest first: input rows, watermark, and closed or late windows."""
    run.deliver(
        read_stream_metrics(run.spark, run.options.checkpoint).orderBy(
            "batch_id", ascending=False
        )
    )


@command("silver", "gold", "checkpoint", "trigger")
def gold(run: Run) -> None:
    """Stream Silver into Gold running totals, which the dashboard can read instead of Silver."""
    if run.options.recount:
        rebuild_gold(run.table("silver"), run.table("gold"), run.options.checkpoint)
    else:
        runner.run(start_gold(run.table("silver"), run.table("gold"), *run.schedule()))


@command("topic", "bronze", "silver", "checkpoint", "start", "window", "trigger")
def chain(run: Run) -> None:
    """Create missing tables, and stream the topic through Bronze into Silver."""
    tables = (run.table("bronze"), run.table("silver"))
    from_end = run.options.start == "latest"
    pipeline = StreamingPipeline(
        run.topic(), *tables, run.options.checkpoint, run.rules(), from_end
    )
    with recording_progress(run.spark, pipeline.silver_checkpoint):
        if run.options.once:
            pipeline.catch_up()
        else:
            with pipeline.running(run.trigger()) as queries:
                runner.run(*queries)


@command("refresh", "version")
def dashboard(run: Run) -> None:
    """Print the five reports from one snapshot of Silver or Gold."""
    source, build_reports = (
        ("gold", refresh_from_gold)
        if run.options.gold
        else ("silver", refresh_dashboard)
    )

    def refresh() -> None:
        for name, report_df in build_reports(
            run.reported_table(source), run.options.now
        ).items():
            print(name)
            report_df.show(ALL_ROWS, truncate=False)

    while run.options.every:
        try:
            refresh()
        except (TableError, PySparkException, Py4JJavaError) as error:
            print(
                f"This refresh failed, and the next will try again: {error}",
                file=sys.stderr,
            )
        sleep(run.options.every.total_seconds())
    refresh()


@command("statement", "version", "result")
def sql(run: Run) -> None:
    """Run a SQL query on current or historical snapshots through the ventes_bronze and ventes_silver views."""
    if run.options.bronze:
        register_bronze(run.table("bronze"), run.options.as_of)
    if run.options.silver:
        register_silver(run.reported_table("silver"))
    run.deliver(run.spark.sql(run.options.statement))


@command("analysis", "bronze", "output", "checkpoint", "window", "trigger")
def stream(run: Run) -> None:
    """Run the named streaming analysis on Bronze."""
    with recording_progress(run.spark, run.options.checkpoint):
        runner.run(
            ANALYSIS_STREAMS[run.options.name](run, run.table("bronze").read_stream())
        )


@command("bronze", "silver", "window", "handover")
def rebuild(run: Run) -> None:
    """Rebuild Silver from all of Bronze, excluding windows still open in the Silver stream."""
    rebuild_silver(
        run.table("bronze").read(), run.table("silver"), run.rules(), run.options.before
    )


@command("bronze", "silver", "window")
def audit(run: Run) -> None:
    """Print the daily sales and revenue present in Bronze but missing from Silver."""
    reconciliation_df = reconcile_silver(
        run.table("bronze").read(), run.table("silver").read(), run.rules()
    )
    reconciliation_df.orderBy("sale_date").show(ALL_ROWS, truncate=False)


@command("bronze", "silver", "days", "window")
def backfill(run: Run) -> None:
    """Recompute a date range in Silver."""
    options = run.options
    backfill_silver(
        run.table("bronze").read(),
        run.table("silver"),
        options.first_day,
        options.last_day,
        run.rules(),
    )


@command("topic", "silver", "delivery", "window")
def upsert(run: Run) -> None:
    """Upsert a batch of messages into a mergeable Silver table, regardless of lateness."""
    delivery = Delivery(run.options.topic.rstrip("/"), run.options.delivery)
    upsert_silver(
        build_bronze_rows(run.topic().read()),
        run.table("silver"),
        delivery,
        run.rules(),
    )


@command("topic", "bronze")
def replay(run: Run) -> None:
    """Replay the topic and insert any sales missing from Bronze."""
    print(
        f"{merge_new_sales(run.topic().read(), run.table('bronze')).count()} sales inserted"
    )


@command("topic", "bronze", "delivery")
def add_fields(run: Run) -> None:
    """Append a batch of messages to Bronze, adding the sales channel and shipping fee columns."""
    delivery = Delivery(run.options.topic.rstrip("/"), run.options.delivery)
    append_with_schema_evolution(
        run.topic().read(), run.table("bronze"), delivery=delivery
    )


@command("bronze", "output", "limit")
def archive(run: Run) -> None:
    """Move expired rows from Bronze to an archive table."""
    archive_expired(run.table("bronze"), run.table("output"), run.options.before)


@command("bronze", "data", "output")
def update_directory(run: Run) -> None:
    """Upsert clients from Bronze into the client table, initializing it from the input dataset if needed."""
    client_table = run.table("output")
    if not client_table.exists():
        client_table.create_from(run.data().clients())
    upsert_directory(run.table("bronze").read(), client_table).groupBy(
        "merge_action"
    ).count().show()


@command("table", "size")
def compact(run: Run) -> None:
    """Compact a table's small files into larger ones."""
    run.table("table").compact(run.options.target_mb << 20)


@command("table")
def retire(run: Run) -> None:
    """Move a Parquet table's obsolete files to a sibling directory and print its path."""
    print(ParquetTable(run.spark, run.options.table).set_aside_replaced())


@command("bronze", "silver", "ids", "window")
def erase(run: Run) -> None:
    """Anonymize the given clients in Bronze and Silver, preserving their sales."""
    client_ids_df = run.spark.read.parquet(literal_pattern(run.options.ids))
    result = erase_clients(
        client_ids_df, run.table("bronze"), run.table("silver"), run.rules()
    )
    print(f"{result.windows.count()} windows made anonymous")
    for path in result.former_files:
        print(f"To finish the erasure, remove {path}")


@command("bronze", "silver", "window", "result")
def lineage(run: Run) -> None:
    """Trace each message in a traceable Bronze table to its Silver row, or report why it has none."""
    run.deliver(
        trace_message_lineage(
            run.table("bronze").read(), run.table("silver").read(), run.rules()
        )
    )


@command("query", "data", "result")
def query(run: Run) -> None:
    """Run a predefined query on a data directory."""
    run.deliver(get_named_queries()[run.options.name](run.spark, run.options.data))
