"""Load each source file into its staging table."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import (
    CPI,
    CPI_FILE,
    DATE,
    GENRE,
    MOVIE_GENRE,
    MOVIE_LISTS,
    MOVIES,
    MOVIES_FILE,
    RATINGS,
    RATINGS_FILE,
)
from reelmart.operators.profiling import preview
from reelmart.operators.unnesting import count_unparsable
from reelmart.plans import shaping
from reelmart.plans.shaping import StagingResult
from reelmart.plans.workspace import create_warehouse, restore_delivery
from reelmart.scratch import cached
from reelmart.sources.csv_files import read_typed
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import Table

log = logging.getLogger(__name__)


def counted_genres(source_df: DataFrame, *, strict: bool = False) -> StagingResult:
    """Log the number of unparsable genre lists, then apply `shaping.genres`."""
    unparsable_counts = count_unparsable(source_df, {"genres": MOVIE_LISTS["genres"]})
    log.info("%d genre lists are unparsable", unparsable_counts["genres"])
    return shaping.genres(source_df, strict=strict)


def _complete_dates(source_df: DataFrame) -> StagingResult:
    return shaping.build_date_dimension(source_df, require_complete=True)


# Maps each table to its (source file layout, transform function).
FILE_FEEDS = {
    RATINGS: (RATINGS_FILE, shaping.ratings),
    MOVIES: (MOVIES_FILE, shaping.movies),
    MOVIE_GENRE: (MOVIES_FILE, shaping.movie_genres),
    GENRE: (MOVIES_FILE, counted_genres),
    DATE: (MOVIES_FILE, _complete_dates),
    CPI: (CPI_FILE, shaping.price_index),
}


def stage(
    warehouse: Warehouse, table: Table, staging_result: StagingResult, delivery: str
) -> str:
    """Write the staging table and quarantine, overwriting any earlier attempt, and return the staging stamp."""
    if staging_result.rejected is not None:
        warehouse.quarantine(table, staging_result.rejected, delivery)
    return warehouse.stage(table, staging_result.rows)


def stage_file(
    warehouse: Warehouse, table: Table, base_path: str, delivery: str
) -> DataFrame:
    """Stage one table from the delivery under `base_path`, and return the staged rows."""
    layout, transform = FILE_FEEDS[table]
    source_df = read_typed(warehouse.spark, base_path, layout)
    # Cache when the movie file is scanned twice: to quarantine rows (MOVIES) or count unparsable lists (GENRE).
    with cached(source_df) if table in (MOVIES, GENRE) else nullcontext():
        stage(warehouse, table, transform(source_df), delivery)
    return warehouse.read(table.staging)


def _stage_archived_file(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    layout, _ = FILE_FEEDS[table]
    base_path = restore_delivery(spark, data_dir, [layout])
    return stage_file(create_warehouse(spark), table, base_path, "archived")


def stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ratings file, quarantining records that lack a user id or a movie id.

    Duplicates, null ratings and out-of-range ratings are kept, because the merge and the reports
    decide which ratings to use.
    """
    staged_df = _stage_archived_file(spark, data_dir, RATINGS).drop("user_movie_id")
    preview(staged_df, 5, with_schema=True)
    return staged_df


def stage_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one complete dimension row per movie, quarantining rows that exceed a length limit.

    A row is complete when all ten dimension fields are populated; a zero budget or revenue counts as
    populated. Deduplication keeps the complete record with the most votes, without combining records.
    """
    return _stage_archived_file(spark, data_dir, MOVIES)


def stage_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the genre dimension from the genre lists of the movie file.

    Incomplete movie records are included. If a genre has several spellings, the first in sort order
    is used so that reruns are deterministic.
    """
    return _stage_archived_file(spark, data_dir, GENRE)


def stage_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the movie-genre bridge table from the genre lists of the movie file.

    A movie with several records gets the union of their genres. Only the movie id and the genre id
    are required.
    """
    return _stage_archived_file(spark, data_dir, MOVIE_GENRE)


def stage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the date dimension from the release dates of fully populated movie records.

    A record is excluded if any of its 24 fields is empty or has the wrong type. Gaps between dates
    are not filled.
    """
    return _stage_archived_file(spark, data_dir, DATE)


def stage_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ticket-price index file, quarantining all records with a duplicated date.

    Records without a date are dropped. Records without an index value are kept with a null value.
    """
    return _stage_archived_file(spark, data_dir, CPI)
