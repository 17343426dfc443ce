"""Upsert staged rows into the target tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import (
    CPI,
    DATE,
    GENRE,
    MOVIE_GENRE,
    MOVIES,
    RATED_PAIR,
    RATINGS,
    RAW_RATINGS,
)
from reelmart.operators.constraints import (
    ConstraintViolation,
    violated_rules,
    require_valid,
)
from reelmart.operators.joins import lookup
from reelmart.operators.merging import (
    ACTION,
    INSERTED,
    UPDATED,
    Changes,
    plan_distinct_upsert,
    insert_missing,
    plan_sequenced_upsert,
    upsert,
)
from reelmart.plans import shaping
from reelmart.plans.shaping import StagingResult
from reelmart.plans.staging import stage
from reelmart.plans.workspace import warehouse_from_snapshot
from reelmart.ratings import has_both_ids, get_latest_ratings
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.dataset import batch, batch_numbers, read_for_parsing, read_table
from reelmart.sources.reports import create_report_df
from reelmart.sources.warehouse import FILE_TAG, Version, Warehouse
from reelmart.tables import Table

log = logging.getLogger(__name__)


def compute_staged_rating_changes(warehouse: Warehouse) -> Changes:
    """Compute fact table changes from staged ratings. Updates use each pair's latest, then highest, rating."""
    target_df = warehouse.read_tagged(RATINGS)
    staged_df = warehouse.staged_rows(RATINGS, "rated_at bigint")
    return plan_sequenced_upsert(
        target_df,
        staged_df,
        RATED_PAIR,
        "user_movie_id",
        ["rated_at", "rating"],
        [FILE_TAG],
    )


def prepare_rating_changes(warehouse: Warehouse, changes: Changes) -> Version:
    """Write the inserted ratings and rewrite only the files that contain updated rows."""
    return warehouse.prepare_change(
        RATINGS, changes.overwritten, lambda df: changes.applied_to(df, RATED_PAIR)
    )


@frees_scratch
def prepare_merge(warehouse: Warehouse, table: Table) -> Version:
    """Merge the staging table into a new version of `table` and validate it, without publishing."""
    if table is RATINGS:
        return prepare_rating_changes(
            warehouse, compute_staged_rating_changes(warehouse)
        )
    merge_fn = insert_missing if table is MOVIE_GENRE else upsert
    return warehouse.prepare(
        table, merge_fn(warehouse.read(table), warehouse.read(table.staging), table.key)
    )


def merge_delivery(
    warehouse: Warehouse, table: Table, staging_result: StagingResult, batch_id: str
) -> Version:
    """Stage rows, merge them, publish the result and drop the staging table."""
    stage(warehouse, table, staging_result, batch_id)
    version = prepare_merge(warehouse, table)
    warehouse.publish(version)
    warehouse.drop_staging(table)
    return version


def with_stored_id(ratings_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Add `stored_id` to the ratings: the row's id if it already existed in `snapshot_df`, otherwise null."""
    row_id = F.col("user_movie_id")
    is_existing = row_id <= snapshot_df.agg(F.max(row_id)).scalar()
    return ratings_df.select(
        row_id, F.when(is_existing, row_id).alias("stored_id"), *RATED_PAIR, "rating"
    )


def _upsert_history(
    spark: SparkSession, data_dir: str, table: Table, history: StagingResult
) -> DataFrame:
    """Upsert all historical batches into a snapshot of the table as a single batch."""
    return merge_delivery(
        warehouse_from_snapshot(spark, data_dir, [table]), table, history, "history"
    ).rows


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings into the ratings fact table, keyed by user and movie.

    Existing rows with a matching key keep their id and are updated to the latest rating. All rows
    with a new key, including duplicates, are inserted with a new id and a null `stored_id`.
    """
    warehouse = warehouse_from_snapshot(spark, data_dir, [RATINGS])
    merge_delivery(
        warehouse,
        RATINGS,
        shaping.ratings(read_table(spark, data_dir, "raw_ratings")),
        "history",
    )
    return with_stored_id(
        warehouse.read(RATINGS), read_table(spark, data_dir, "stored_ratings")
    )


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies into the movie dimension.

    Movies are deduplicated by keeping the complete row with the most votes. Returns the full
    merged table, with a `merge_action` of 'updated', 'inserted' or 'kept' for each row.
    """
    history = shaping.movies(read_table(spark, data_dir, "raw_movies"))
    return _upsert_history(spark, data_dir, MOVIES, history)


def upsert_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new genre links into the bridge table, keeping existing links even if absent from the source.

    Returns the deduplicated links, with a `merge_action` of 'inserted' or 'kept'.
    """
    warehouse = warehouse_from_snapshot(spark, data_dir, [MOVIE_GENRE])
    warehouse.stage(
        MOVIE_GENRE,
        shaping.movie_genres(read_for_parsing(spark, data_dir, "raw_movies")).rows,
    )
    target_df = warehouse.read(MOVIE_GENRE).distinct()
    staged_df = warehouse.read(MOVIE_GENRE.staging)
    version = warehouse.prepare(
        MOVIE_GENRE, insert_missing(target_df, staged_df, MOVIE_GENRE.key)
    )
    warehouse.publish(version)
    warehouse.drop_staging(MOVIE_GENRE)
    return version.rows


@frees_scratch
def upsert_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming genres into the genre dimension, updating the names of existing genres.

    Names over the length limit are quarantined, and each genre uses the remaining name that sorts
    first. Returns the full merged table with each row's `merge_action`.
    """
    exploded_df = materialize(
        shaping.explode_genres(read_for_parsing(spark, data_dir, "raw_movies"))
    )
    valid_df, rejected_df = shaping.validate_constraints(exploded_df, GENRE.staging)
    return _upsert_history(
        spark,
        data_dir,
        GENRE,
        StagingResult(shaping.genre_names(valid_df), rejected_df),
    )


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming release dates into the date dimension.

    Existing dates absent from the source keep their values, even if stale. Returns the full
    merged table with each row's `merge_action`.
    """
    history = shaping.build_date_dimension(read_table(spark, data_dir, "raw_movies"))
    return _upsert_history(spark, data_dir, DATE, history)


def upsert_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ticket-price index batches in order, so that revisions overwrite earlier values.

    A batch with duplicate dates is rejected entirely. `source_batch` is the batch that last set
    a date's value, or null if the value comes from the initial snapshot.
    """
    warehouse = warehouse_from_snapshot(spark, data_dir, [CPI])
    raw_df = read_table(spark, data_dir, "raw_cpi")
    accepted_batches = []
    for batch_no in batch_numbers(raw_df):
        warehouse.stage(CPI, shaping.price_index_rows(batch(raw_df, batch_no)))
        try:
            require_valid(warehouse.read(CPI.staging), CPI.staging)
        except ConstraintViolation as violation:
            log.warning("price index edition %d is rejected: %s", batch_no, violation)
        else:
            warehouse.publish(prepare_merge(warehouse, CPI))
            accepted_batches.append(batch_no)
        warehouse.drop_staging(CPI)
    source_batches_df = (
        raw_df.filter(F.col("batch_no").isin(accepted_batches))
        .groupBy(F.col("obs_date").alias("date_cd"))
        .agg(F.max("batch_no").alias("source_batch"))
    )
    return warehouse.read(CPI).join(source_batches_df, "date_cd", "left")


@frees_scratch
def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest rating per user and movie, assigning deterministic surrogate keys.

    New pairs get consecutive ids after the maximum existing id, ordered by user and then movie.
    """
    warehouse = warehouse_from_snapshot(spark, data_dir, [RATINGS])
    latest_df = materialize(
        get_latest_ratings(
            read_table(spark, data_dir, "raw_ratings").filter(has_both_ids())
        )
    )
    changes = plan_distinct_upsert(
        warehouse.read_tagged(RATINGS),
        latest_df,
        RATED_PAIR,
        "user_movie_id",
        [FILE_TAG],
    )
    warehouse.publish(prepare_rating_changes(warehouse, changes))
    return warehouse.read(RATINGS)


def merge_or_quarantine_ratings(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: str
) -> dict:
    """Merge a ratings batch if every row has both ids; otherwise quarantine the entire batch."""
    valid_df, rejected_df = shaping.ratings(batch_df)
    rejected_count = rejected_df.count()
    action_counts = {}
    if rejected_count:
        log.warning(
            "delivery %s is rejected: %d rows lack an id", batch_id, rejected_count
        )
        reason = F.coalesce(
            violated_rules(RAW_RATINGS), F.lit("delivery has rows without an id")
        )
        warehouse.quarantine(RATINGS, batch_df.withColumn("reason", reason), batch_id)
    else:
        version = merge_delivery(warehouse, RATINGS, StagingResult(valid_df), batch_id)
        action_counts = dict(version.rows.groupBy(ACTION).count().collect())
    return {
        "accepted": not rejected_count,
        "bad_rows": rejected_count,
        "rows_updated": action_counts.get(UPDATED, 0),
        "rows_inserted": action_counts.get(INSERTED, 0),
        "rows_after": warehouse.read(RATINGS).count(),
    }


def all_or_nothing_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings batches in order, rejecting any batch that contains an invalid row.

    A row is invalid if either id is null. Returns one row per batch with its `accepted` flag,
    its `bad_rows` count, the updated and inserted row counts, and the table's row count afterwards.
    """
    warehouse = warehouse_from_snapshot(spark, data_dir, [RATINGS])
    raw_df = read_table(spark, data_dir, "raw_ratings")
    report_rows = [
        {
            "batch_no": n,
            **merge_or_quarantine_ratings(warehouse, batch(raw_df, n), f"batch_{n}"),
        }
        for n in batch_numbers(raw_df)
    ]
    schema = (
        "batch_no int, accepted boolean, bad_rows bigint, "
        "rows_updated bigint, rows_inserted bigint, rows_after bigint"
    )
    return create_report_df(spark, report_rows, schema)


def genres_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each movie's genre names as they will be after the incoming batches are merged.

    No table is modified. Incoming names take precedence over existing ones, and links to a genre
    with no name in either source are kept with a null name.
    """
    exploded_df = materialize(
        shaping.explode_genres(read_for_parsing(spark, data_dir, "raw_movies"))
    )
    incoming_links_df = exploded_df.select(*MOVIE_GENRE.key).dropna()
    links_df = (
        read_table(spark, data_dir, "stored_movie_genre")
        .union(incoming_links_df)
        .distinct()
    )
    genres_df = upsert(
        read_table(spark, data_dir, "stored_genre"),
        shaping.genre_names(exploded_df),
        GENRE.key,
    )
    return lookup(links_df, genres_df, ["genre_id"], "left").select(
        "movie_id", "genre_id", "genre_name"
    )
