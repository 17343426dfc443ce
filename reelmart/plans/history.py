"""Track data that merges overwrite: SCD Type 2 movie history and a ratings change data feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.model import RATED_PAIR, RATINGS
from reelmart.operators.cleaning import first_per_key
from reelmart.operators.merging import Changes
from reelmart.plans import shaping
from reelmart.plans.staging import stage
from reelmart.plans.upserts import prepare_rating_changes, compute_staged_rating_changes
from reelmart.plans.workspace import create_warehouse, warehouse_from_snapshot
from reelmart.ratings import HIGHEST_RATING, LOWEST_RATING, is_valid_rating
from reelmart.scratch import frees_scratch
from reelmart.sources.dataset import batch, batch_numbers, read_table
from reelmart.sources.filesystem import SharedPath
from reelmart.sources.folders import replace_partitions
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import Table

_TRACKED_COLUMNS = {
    "is_adult": "string",
    "budget": "bigint",
    "original_language": "string",
    "title": "string",
    "release_date": "date",
    "revenue": "bigint",
}
MOVIE_HISTORY = Table(
    "movie_history",
    {
        "movie_id": "bigint",
        "version_no": "int",
        **_TRACKED_COLUMNS,
        "from_batch": "int",
        "to_batch": "int",
    },
    key=("movie_id", "version_no"),
)

_CHANGES_SCHEMA = "user_id bigint, movie_id bigint, kind string, old_rating double, new_rating double, batch_no int"
_TOTALS_SCHEMA = "movie_id bigint, n_inserted bigint, n_altered bigint, n_ratings bigint, stars decimal(38,18), batch_no int"


def _record_loaded_batches(
    warehouse: Warehouse, version: str, batches: list[int]
) -> None:
    """Journal the loaded batches under the version name, so that they commit atomically with it."""
    warehouse.journal("deliveries").put(version, {"batches": batches})


def _get_loaded_batches(warehouse: Warehouse, table: Table) -> list[int] | None:
    entry = warehouse.journal("deliveries").get(warehouse.live_version(table.name))
    return entry and entry["batches"]


def _get_pending_batches(incoming: DataFrame, loaded_batches: list[int]) -> list[int]:
    pending_batches = [
        batch_no
        for batch_no in batch_numbers(incoming)
        if batch_no not in loaded_batches
    ]
    if pending_batches and loaded_batches and pending_batches[0] < loaded_batches[-1]:
        raise ValueError(
            f"delivery {pending_batches[0]} cannot be loaded after delivery {loaded_batches[-1]}"
        )
    return pending_batches


def extend_movie_history(
    warehouse: Warehouse, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Apply pending batches to `movie_history`, seeding it from `stored` on the first run."""
    warehouse.create_table(MOVIE_HISTORY)
    loaded_batches = _get_loaded_batches(warehouse, MOVIE_HISTORY)
    pending_batches = _get_pending_batches(incoming, loaded_batches or [])
    if pending_batches or loaded_batches is None:
        pending_movies = incoming.filter(F.col("batch_no").isin(pending_batches))
        candidates = shaping.movie_candidates(
            pending_movies, F.col("batch_no").alias("from_batch")
        ).rows
        staged = first_per_key(
            candidates, ["movie_id", "from_batch"], shaping.movie_dedup_order()
        )
        existing = stored if loaded_batches is None else warehouse.read(MOVIE_HISTORY)
        version = warehouse.prepare(
            MOVIE_HISTORY,
            _build_scd2_versions(
                existing.unionByName(staged, allowMissingColumns=True)
            ),
        )
        _record_loaded_batches(
            warehouse, version.name, (loaded_batches or []) + pending_batches
        )
        warehouse.publish(version)
    return warehouse.read(MOVIE_HISTORY)


def _build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Create a version for each snapshot that differs from the previous. Expects at most one per movie and batch."""
    window = Window.partitionBy("movie_id").orderBy("from_batch")
    tracked = F.struct(*_TRACKED_COLUMNS)
    changed = snapshots.withColumn(
        "is_same", tracked.eqNullSafe(F.lag(tracked).over(window))
    ).filter("NOT is_same")
    version_cols = {
        "version_no": F.row_number().over(window),
        "to_batch": F.lead("from_batch").over(window),
    }
    return changed.withColumns(version_cols).select(*MOVIE_HISTORY.columns)


def movie_dimension_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 movie history, with the batch range in which each version was valid.

    A new version starts when the adult flag, budget, language, title, release date or revenue changes.
    `from_batch` is null for the initial stored version, and `to_batch` is null for the current one.
    """
    stored, incoming = (
        read_table(spark, data_dir, name) for name in ("stored_movies", "raw_movies")
    )
    return extend_movie_history(create_warehouse(spark, output), stored, incoming)


class RatingsChangeFeed:
    """Merges ratings batches and writes a change data feed alongside the warehouse tables.

    Each batch has a partition in `changes` and in `totals`. Both are written before the merge is
    published, and rerunning a failed batch overwrites its partitions, so retries are idempotent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._changes, self._totals = (
            f"{warehouse.location}/rating_{name}" for name in ("changes", "totals")
        )
        for path in (self._changes, self._totals):
            SharedPath(warehouse.spark, path).make_folder()

    def changes(self) -> DataFrame:
        """Return every row that a batch 'inserted' or 'altered', with its old and new rating."""
        return self._warehouse.spark.read.schema(_CHANGES_SCHEMA).parquet(self._changes)

    def totals(self) -> DataFrame:
        """Return each movie's totals after every batch that changed it. A null `batch_no` marks the baseline."""
        return self._warehouse.spark.read.schema(_TOTALS_SCHEMA).parquet(self._totals)

    def catch_up(self, incoming: DataFrame) -> None:
        """Apply pending batches. The feed must be the only writer to the ratings table."""
        warehouse = self._warehouse
        loaded_batches = _get_loaded_batches(warehouse, RATINGS)
        if loaded_batches is None:
            if not self.changes().isEmpty():
                raise ValueError(
                    "the ratings were changed outside the feed, so its totals are out of date"
                )
            valid_ratings = warehouse.read(RATINGS).filter(is_valid_rating())
            baseline = valid_ratings.selectExpr(
                "movie_id",
                "'stored' kind",
                "double(NULL) old_rating",
                "rating new_rating",
            )
            self._write(_aggregate_movie_deltas(baseline), self._totals, None)
            loaded_batches = []
            _record_loaded_batches(
                warehouse, warehouse.live_version(RATINGS.name), loaded_batches
            )
        for batch_no in _get_pending_batches(incoming, loaded_batches):
            loaded_batches = [*loaded_batches, batch_no]
            self._apply(batch(incoming, batch_no), loaded_batches)

    @frees_scratch
    def _apply(self, batch_df: DataFrame, loaded_batches: list[int]) -> None:
        warehouse = self._warehouse
        batch_no = loaded_batches[-1]
        stage(warehouse, RATINGS, shaping.ratings(batch_df), f"batch_{batch_no}")
        changes = compute_staged_rating_changes(warehouse)
        self._write(_build_change_feed(changes), self._changes, batch_no)

        deltas = _aggregate_movie_deltas(batch(self.changes(), batch_no))
        prior_totals = (
            self.totals()
            .filter(~F.col("batch_no").eqNullSafe(batch_no))
            .join(deltas, "movie_id", "left_semi")
        )
        latest_totals = first_per_key(prior_totals, ["movie_id"], [F.desc("batch_no")])
        joined = deltas.join(
            latest_totals.select("movie_id", F.struct("*").alias("before")),
            "movie_id",
            "left",
        )
        updated_totals = {
            name: F.col(name) + F.zeroifnull(f"before.{name}")
            for name in ("n_ratings", "stars")
        }
        self._write(
            joined.withColumns(updated_totals).drop("before"), self._totals, batch_no
        )

        version = prepare_rating_changes(warehouse, changes)
        _record_loaded_batches(warehouse, version.name, loaded_batches)
        warehouse.publish(version)
        warehouse.drop_staging(RATINGS)

    def _write(self, df: DataFrame, path: str, batch_no: int | None) -> None:
        schema = (self.changes() if path == self._changes else self.totals()).schema
        replace_partitions(
            df.withColumn("batch_no", F.lit(batch_no)).to(schema),
            path,
            "batch_no",
            rebalance=False,
        )


def _build_change_feed(changes: Changes) -> DataFrame:
    matched = changes.overwritten.withColumn("new_rating", F.col("_new.rating"))
    updated = matched.filter("NOT rating <=> new_rating")
    return updated.selectExpr(
        *RATED_PAIR, "'altered' AS kind", "rating AS old_rating", "new_rating"
    ).union(changes.inserts.selectExpr(*RATED_PAIR, "'inserted'", "NULL", "rating"))


def _aggregate_movie_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate changes into per-movie deltas. Ratings are summed as decimals, so retractions are exact."""
    old_rating, new_rating = (
        F.when(
            F.col(name).between(LOWEST_RATING, HIGHEST_RATING),
            F.col(name).cast("decimal(17,16)"),
        )
        for name in ("old_rating", "new_rating")
    )
    return changes.groupBy("movie_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in ("inserted", "altered")
        ),
        (F.count(new_rating) - F.count(old_rating)).alias("n_ratings"),
        F.sum(F.zeroifnull(new_rating) - F.zeroifnull(old_rating)).alias("stars"),
    )


def ratings_change_feed_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the ratings change feed and use it to maintain per-movie totals incrementally.

    Returns one row per batch and changed movie: the insert and update counts, and the movie's
    resulting rating count and mean. Overwritten ratings are excluded from the totals.
    """
    feed = RatingsChangeFeed(
        warehouse_from_snapshot(spark, data_dir, [RATINGS], output)
    )
    feed.catch_up(read_table(spark, data_dir, "raw_ratings"))
    mean_rating = F.try_divide(F.col("stars").cast("double"), "n_ratings").alias(
        "mean_rating"
    )
    batch_totals = feed.totals().filter("batch_no IS NOT NULL")
    return batch_totals.select(
        "batch_no", "movie_id", "n_inserted", "n_altered", "n_ratings", mean_rating
    )
