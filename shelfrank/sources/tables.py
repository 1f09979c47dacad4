"""Shared table definitions. Every read uses an explicit schema; none is inferred.

Tables used by a single job are defined in that job's module.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``key`` lists the columns that upserts match on; it need not be unique.
    ``clustered_by`` is the sort order across files and defaults to the key. Lookups on its first
    column read only the pages that contain the requested ids.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def order(self) -> tuple[str, ...]:
        return self.clustered_by or self.key


RECS_FIELD = "recs array<struct<product_id:bigint,score:double>>"
RATING_SCHEMA = "user_id bigint, product_id bigint, score double, ts bigint"

# Raw input.
PRODUCT_LINES = Table("product_lines", "line_no bigint, line string")
RATING_LINES = Table("rating_lines", "line_no bigint, line string")
RATING_MESSAGES = Table(
    "rating_messages",
    "message_id bigint, message_key string, payload string, arrived_at timestamp",
)
HISTORY_LISTS = Table(
    "history_lists",
    "list_key string, entries array<string>",
    clustered_by=("list_key",),
)
QUARANTINE = Table(
    "quarantine", "source string, record_id bigint, reason string, raw string"
)

# Catalogue and ratings.
PRODUCTS = Table(
    "products",
    "product_id bigint, name string, image_url string, categories string, tags string",
    key=("product_id",),
    clustered_by=("product_id",),
)
RATINGS = Table("ratings", RATING_SCHEMA, clustered_by=("user_id", "product_id"))
RATINGS_BY_PRODUCT = Table(
    "ratings_by_product", RATING_SCHEMA, clustered_by=("product_id", "user_id")
)
RATING_EVENTS = Table("rating_events", f"event_id bigint, {RATING_SCHEMA}")

# Statistics.
POPULAR_PRODUCTS = Table("popular_products", "product_id bigint, rating_count bigint")
MONTHLY_POPULAR_PRODUCTS = Table(
    "monthly_popular_products", "product_id bigint, rating_count bigint, year_month int"
)
AVERAGE_RATINGS = Table("average_ratings", "product_id bigint, avg_score double")

# Latent factor model.
USER_FACTORS = Table(
    "user_factors", "user_id bigint, features array<double>", key=("user_id",)
)
PRODUCT_FACTORS = Table("product_factors", "product_id bigint, features array<double>")

# Recommendation lists published by the offline model.
USER_RECS = Table("user_recs", f"user_id bigint, {RECS_FIELD}")
PRODUCT_RECS = Table("product_recs", f"product_id bigint, {RECS_FIELD}")
# Source vectors of those similarities, used to score pairs missing from truncated lists.
PRODUCT_REC_VECTORS = Table("product_rec_vectors", PRODUCT_FACTORS.schema)

# Recommendation lists read and written by real-time scoring.
SIMILARITY_LISTS = Table(
    "similarity_lists", f"product_id bigint, {RECS_FIELD}", key=("product_id",)
)
SERVED_LISTS = Table(
    "served_lists", f"list_id bigint, user_id bigint, {RECS_FIELD}", key=("user_id",)
)
LIVE_LISTS = Table(
    "live_lists",
    f"user_id bigint, event_id bigint, ts bigint, {RECS_FIELD}",
    key=("user_id",),
)
