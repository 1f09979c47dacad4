"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import training
from shelfrank.operators.live_scoring import BONUS_SCORES
from shelfrank.operators.similarity_sources import (
    ModelSimilarity,
    Similarity,
    StoredSimilarity,
)
from shelfrank.operators.training import FitSettings
from shelfrank.plans import (
    documents,
    ingest,
    likes,
    models,
    recommendations,
    refresh,
    serving,
    statistics,
    tuning,
    user_data,
)
from shelfrank.registry import get_all_queries
from shelfrank.session import build_session, materialize
from shelfrank.sources import feeds, tables
from shelfrank.sources.documents import DocumentStoreAdapter
from shelfrank.sources.store import AnyStore, ConnectorStore, Store
from shelfrank.streaming import (
    charts,
    histories,
    landing,
    model_serving,
    monitoring,
    recommender,
)
from shelfrank.streaming.feed_health import start_feed_health
from shelfrank.streaming.runner import BATCH_INTERVAL, StreamRun

# Option groups. Each maps a flag to its add_argument() keyword arguments.
STORE_OPTIONS = {
    "--store": dict(required=True, help="folder of the tables to read"),
    "--output": dict(help="folder to write to (default: the store)"),
    "--format": dict(default="parquet", help="Spark data source of the tables"),
    "--option": dict(
        action="append", default=[], metavar="KEY=VALUE", help="for the data source"
    ),
}
CONNECTOR_OPTIONS = {
    "--address-by": dict(
        nargs=2,
        metavar=("LOCATION_OPTION", "TABLE_OPTION"),
        help="for a connector without paths: the options that take the location and the table",
    ),
}
LAYOUT_OPTIONS = {
    "--shop-layout": dict(
        action="store_true", help="read the collections that `publish-documents` writes"
    ),
}
RAW_FILE_OPTIONS = {
    "--products": dict(required=True, help="caret-separated catalogue text"),
    "--ratings": dict(required=True, help="comma-separated rating text"),
}
DELIVERY_OPTIONS = {
    "--file": dict(required=True, help="the delivered text"),
    "--delivery": dict(required=True, help="its name, the same if it is applied again"),
}
RUN_ID_OPTIONS = {
    "--run-id": dict(help="a name for the run; repeat it to resume after a stop")
}
FIT_OPTIONS = {
    "--iterations": dict(type=int, default=FitSettings.iterations),
    "--seed": dict(type=int, default=FitSettings.seed),
}
MODEL_OPTIONS = {
    "--rank": dict(type=int, default=FitSettings.rank),
    "--reg-param": dict(type=float, default=FitSettings.reg_param),
    "--mllib": dict(action="store_true", help="fit with Spark's own ALS"),
    **FIT_OPTIONS,
}
GRID_OPTIONS = {
    "--ranks": dict(type=int, nargs="+", default=tuning.Grid.ranks),
    "--reg-params": dict(type=float, nargs="+", default=tuning.Grid.reg_params),
    "--publish": dict(
        action="store_true", help="refit the winner and publish its lists"
    ),
    **FIT_OPTIONS,
}
STREAM_OPTIONS = {
    "--feed": dict(
        help="folder whose rating_messages or rating_events grow (default: the store)"
    ),
    "--kafka": dict(nargs=2, metavar=("SERVERS", "TOPIC"), help="read a topic instead"),
    "--kafka-option": dict(
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark's Kafka source, such as credentials, starting offsets or a batch bound",
    ),
    "--checkpoint": dict(required=True, help="folder for this stream's progress"),
    "--interval": dict(default=BATCH_INTERVAL, help="time between batches"),
    "--once": dict(
        action="store_true", help="work through what has arrived, then stop"
    ),
}
SERVING_OPTIONS = {
    **CONNECTOR_OPTIONS,
    **LAYOUT_OPTIONS,
    **STREAM_OPTIONS,
    "--bonus": dict(
        choices=BONUS_SCORES, default="none", help="for likes and dislikes"
    ),
    "--publish": dict(
        nargs="+",
        metavar=("FORMAT", "KEY=VALUE"),
        help="also append each batch's lists to this data source, which should upsert by user_id",
    ),
}
SIMILARITY_OPTIONS = {
    "--similarities": dict(
        choices=[tables.SIMILARITY_LISTS.name, tables.PRODUCT_RECS.name],
        default=tables.SIMILARITY_LISTS.name,
    )
}
HISTORY_OPTIONS = {
    "--history": dict(
        nargs="+",
        metavar=("FORMAT", "KEY=VALUE"),
        help="the data source of the history cache (default: history_lists of the store)",
    )
}


@dataclass
class JobContext:
    """Parsed command-line arguments and the stores, feeds and settings built from them."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def source(self) -> AnyStore | DocumentStoreAdapter:
        store = self._store(self.args.store)
        return (
            DocumentStoreAdapter(store)
            if getattr(self.args, "shop_layout", False)
            else store
        )

    @cached_property
    def target(self) -> AnyStore:
        return self._store(self.args.output or self.args.store)

    @cached_property
    def state(self) -> Store:
        """The store for a streaming or tuning job's state tables, which must be file-based."""
        if isinstance(self.source, Store):
            return self.target
        if not self.args.output:
            raise SystemExit("on a document store this job needs a folder as --output")
        return Store(self.spark, self.args.output)

    @property
    def settings(self) -> FitSettings:
        args = self.args
        return FitSettings(
            args.rank, args.iterations, args.reg_param, args.seed, args.mllib
        )

    @property
    def similarity_settings(self) -> FitSettings:
        return replace(self.settings, from_noise=True)

    @cached_property
    def run_id(self) -> str:
        return self.args.run_id or uuid.uuid4().hex

    @cached_property
    def run(self) -> StreamRun:
        interval = None if self.args.once else self.args.interval
        publish = self._publish if getattr(self.args, "publish", None) else None
        return StreamRun(self.state, self.args.checkpoint, interval, publish)

    def target_with(self, *required_tables: tables.Table) -> Store:
        """Return the target store for in-place updates, copying missing tables from the source."""
        for table in required_tables:
            if self.source.exists(table) and not self.target.exists(table):
                self.target.replace(table, self.source.read(table))
        return self.target

    def delivered_lines(self) -> DataFrame:
        return ingest.numbered_lines(self.spark, self.args.file)

    def similarity(self) -> Similarity:
        if self.args.similarities == tables.SIMILARITY_LISTS.name:
            return StoredSimilarity(self.source.read(tables.SIMILARITY_LISTS))
        model_tables = tables.PRODUCT_REC_VECTORS, tables.PRODUCT_RECS
        return ModelSimilarity(
            *(materialize(self.source.read(table)) for table in model_tables)
        )

    def history_cache(self) -> AnyStore:
        if not self.args.history:
            return self.source
        format, *options = self.args.history
        return ConnectorStore(self.spark, format, None, _parse_options(options))

    def messages(self) -> DataFrame:
        if self.args.kafka:
            options = _parse_options(self.args.kafka_option)
            return feeds.kafka_feed(self.spark, *self.args.kafka, options)
        return feeds.table_feed(self.feed(), tables.RATING_MESSAGES)

    def events(self) -> DataFrame:
        if self.args.kafka:
            return landing.as_events(self.messages())
        return feeds.table_feed(self.feed(), tables.RATING_EVENTS)

    def feed(self) -> Store:
        if isinstance(self.source, Store):
            return self._store(self.args.feed or self.args.store)
        return Store(self.spark, self.args.feed) if self.args.feed else self.state

    def _publish(self, recs_df: DataFrame) -> None:
        format, *options = self.args.publish
        recs_df.write.format(format).options(**_parse_options(options)).mode(
            "append"
        ).save()

    def _store(self, location: str) -> AnyStore:
        options = _parse_options(self.args.option)
        if not getattr(self.args, "address_by", None):
            return Store(self.spark, location, self.args.format, options)
        location_option, table_option = self.args.address_by
        options[location_option] = location
        return ConnectorStore(self.spark, self.args.format, table_option, options)


def _parse_options(assignments: list[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


Handler = Callable[[JobContext], object]
COMMANDS: dict[str, tuple[Handler, dict]] = {}


def command(name: str, *option_groups: dict) -> Callable[[Handler], Handler]:
    """Register a subcommand. A returned streaming query is awaited; other results print as JSON."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, {
            k: v for group in option_groups for k, v in group.items()
        }
        return handler

    return register


@command(
    "load", CONNECTOR_OPTIONS, RAW_FILE_OPTIONS, {"--strict": dict(action="store_true")}
)
def _load(job: JobContext) -> None:
    """Overwrite products and ratings from raw files. --strict fails on a malformed line."""
    ingest.load_files(job.target, job.args.products, job.args.ratings, job.args.strict)


@command("statistics", CONNECTOR_OPTIONS, {"--time-zone": dict(default="UTC")})
def _statistics(job: JobContext) -> None:
    """Refresh the popularity, monthly popularity and average score tables."""
    statistics.refresh_statistics(job.source, job.target, job.args.time_zone)


@command(
    "offline",
    CONNECTOR_OPTIONS,
    MODEL_OPTIONS,
    {"--neighbours": dict(type=int, help="default: all")},
)
def _offline(job: JobContext) -> dict:
    """Train the model and publish user recommendations and product similarities."""
    return recommendations.publish_offline_lists(
        job.source, job.target, job.similarity_settings, job.args.neighbours
    )


@command("refresh", RAW_FILE_OPTIONS, RUN_ID_OPTIONS, MODEL_OPTIONS)
def _refresh(job: JobContext) -> list[str]:
    """Run load, statistics and offline in order, resuming from the first incomplete step."""
    return refresh.refresh_all(
        job.target,
        job.args.products,
        job.args.ratings,
        job.run_id,
        job.similarity_settings,
    )


@command("tune", CONNECTOR_OPTIONS, LAYOUT_OPTIONS, RUN_ID_OPTIONS, GRID_OPTIONS)
def _tune(job: JobContext) -> dict:
    """Grid-search hyperparameters on a held-out split and report the best trial."""
    args = job.args
    grid = tuning.Grid(
        tuple(args.ranks), tuple(args.reg_params), args.iterations, args.seed
    )
    if args.publish:
        serving_store = job.source if args.address_by else job.state
        return tuning.publish_best(
            job.source, job.state, job.run_id, grid, serving_store
        ).asDict()
    trials_df = tuning.search_settings(job.source, job.state, job.run_id, grid)
    return trials_df.filter("is_best").first().asDict()


@command("train", MODEL_OPTIONS)
def _train(job: JobContext) -> dict:
    """Train the model on all ratings and publish its factor vectors."""
    model = training.fit_explicit(job.source.read(tables.RATINGS), job.settings)
    return {"release": models.publish_model(job.target, model)}


@command("promote", MODEL_OPTIONS)
def _promote(job: JobContext) -> list[dict]:
    """Train a model and promote it only if it outperforms the saved model on later events."""
    report_df = models.promote_if_better(job.source, job.target, job.settings)
    return [row.asDict() for row in report_df.collect()]


@command("merge-catalog", DELIVERY_OPTIONS)
def _merge_catalog(job: JobContext) -> dict:
    """Upsert a catalogue file into the products table."""
    target = job.target_with(tables.PRODUCTS)
    outcomes_df = ingest.merge_catalog(target, job.delivered_lines(), job.args.delivery)
    return dict(outcomes_df.groupBy("outcome").count().collect())


@command("append-ratings", DELIVERY_OPTIONS)
def _append_ratings(job: JobContext) -> dict:
    """Append ratings from a file, skipping those already stored."""
    target = job.target_with(tables.RATINGS, tables.RATINGS_BY_PRODUCT)
    appended_df = ingest.append_ratings(
        target, job.delivered_lines(), job.args.delivery
    )
    return {"appended": appended_df.count()}


@command("add-to-totals", DELIVERY_OPTIONS)
def _add_to_totals(job: JobContext) -> None:
    """Add a ratings file to the monthly totals, initialising them from stored ratings if needed."""
    if not job.target.was_written(statistics.MONTHLY_TOTALS):
        statistics.start_monthly_totals(job.source, job.target)
    statistics.add_to_monthly_totals(
        job.target, job.delivered_lines(), job.args.delivery
    )


@command("rebuild-history")
def _rebuild_history(job: JobContext) -> None:
    """Rebuild the cache of each user's recent ratings from the stored ratings."""
    serving.rebuild_history_lists(job.source, job.target)


@command("compact-lists")
def _compact_lists(job: JobContext) -> None:
    """Compact the served lists to one per user, dropping entries that can't be displayed."""
    serving.compact_lists(job.source, job.target_with(tables.SERVED_LISTS))


@command("reconcile-history", HISTORY_OPTIONS)
def _reconcile_history(job: JobContext) -> dict:
    """Write a table of mismatches between the history cache and the stored ratings."""
    mismatches_df = user_data.cache_faults(job.source, job.history_cache())
    job.target.replace(user_data.CACHE_FAULTS, mismatches_df)
    return dict(
        job.target.read(user_data.CACHE_FAULTS).groupBy("fault").count().collect()
    )


@command(
    "erase-users",
    RUN_ID_OPTIONS,
    {"--before": dict(type=int, required=True, help="epoch seconds")},
)
def _erase_users(job: JobContext) -> dict:
    """Erase users last active before a cutoff from the ratings, cache, served lists and model."""
    target = job.target_with(*user_data.ERASABLE_TABLES.values())
    erased_df = user_data.erase_users(job.source, target, job.args.before, job.run_id)
    return {"erased": erased_df.count(), "run_id": job.run_id}


@command("learn-ranking", CONNECTOR_OPTIONS)
def _learn_ranking(job: JobContext) -> dict:
    """Train a model to predict likes and use it to rank each user's current candidates."""
    return likes.publish_learned_lists(job.source, job.target)


@command("publish-documents", CONNECTOR_OPTIONS)
def _publish_documents(job: JobContext) -> None:
    """Copy ratings and lists from Parquet to the shop's collections. --format applies to output."""
    documents.publish_documents(
        Store(job.spark, job.args.store), DocumentStoreAdapter(job.target)
    )


@command("serve", SERVING_OPTIONS, SIMILARITY_OPTIONS, HISTORY_OPTIONS)
def _serve(job: JobContext) -> StreamingQuery:
    """Update live recommendations from rating messages, using cached user histories."""
    return recommender.start_with_cached_history(
        job.messages(),
        job.similarity(),
        job.source,
        job.run,
        job.args.bonus,
        job.history_cache(),
    )


@command("serve-stateful", SERVING_OPTIONS, SIMILARITY_OPTIONS)
def _serve_stateful(job: JobContext) -> StreamingQuery:
    """Update live recommendations from events, keeping user histories as streaming state."""
    return recommender.start_with_own_history(
        job.events(), job.similarity(), job.source, job.run, job.args.bonus
    )


@command("train-and-serve", SERVING_OPTIONS, MODEL_OPTIONS)
def _train_and_serve(job: JobContext) -> StreamingQuery:
    """Train and publish similarities if not already done, then serve live recommendations."""
    return model_serving.train_then_serve(
        job.events(), job.source, job.run, job.similarity_settings, job.args.bonus
    )


@command("serve-latest", SERVING_OPTIONS)
def _serve_latest(job: JobContext) -> StreamingQuery:
    """Serve live recommendations, switching to each new similarity release from `retrain`."""
    return model_serving.start_following_releases(
        job.events(), job.source, job.run, job.args.bonus
    )


@command(
    "retrain", CONNECTOR_OPTIONS, MODEL_OPTIONS, {"--feed": STREAM_OPTIONS["--feed"]}
)
def _retrain(job: JobContext) -> dict:
    """Release similarities for `serve-latest` from the ratings, events and landed messages."""
    settings = job.similarity_settings
    release_number = model_serving.retrain_on_live_ratings(
        job.source, job.feed(), job.state, settings
    )
    return {"release": release_number}


TABLE_SYNC_HANDLERS = {
    "messages": lambda job: landing.start_ingest(job.messages(), job.run),
    "current-ratings": lambda job: landing.start_current_ratings(
        job.events(), job.source, job.run
    ),
    "recent-ratings": lambda job: histories.start_recent_ratings(job.events(), job.run),
    "candidates": lambda job: recommender.start_candidates(
        job.events(), job.source, job.run
    ),
    "product-totals": lambda job: charts.start_product_totals(
        job.events(), job.source, job.run
    ),
    "trending": lambda job: charts.start_trending_charts(job.events(), job.run),
    "heavy-products": lambda job: charts.start_heavy_hitters(job.events(), job.run),
    "model-error": lambda job: monitoring.start_model_error_monitor(
        job.messages(), job.source, job.run
    ),
    "feed-health": lambda job: start_feed_health(job.messages(), job.run),
    "bursts": lambda job: monitoring.start_burst_detection(job.events(), job.run),
}


@command("follow", {"table": dict(choices=TABLE_SYNC_HANDLERS)}, STREAM_OPTIONS)
def _follow(job: JobContext) -> StreamingQuery:
    """Keep one table up to date from the ratings stream."""
    return TABLE_SYNC_HANDLERS[job.args.table](job)


@command("query", {"name": dict(choices=sorted(get_all_queries()), metavar="NAME")})
def _query(job: JobContext) -> None:
    """Run a named query on Parquet tables. Show its first rows, or write all to a new --output."""
    result_df = get_all_queries()[job.args.name](job.spark, job.args.store)
    if job.args.output:
        result_df.write.save(job.args.output, job.args.format)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "shelfrank", description="Ratings analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, options) in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for flag, kwargs in {**STORE_OPTIONS, **options}.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    job = JobContext(build_session(), args)
    result = args.handler(job)
    if isinstance(result, StreamingQuery):
        job.run.finish(result)
    elif result is not None:
        print(json.dumps(result))
