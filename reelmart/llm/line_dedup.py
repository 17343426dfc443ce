"""Cross-document line deduplication, to remove boilerplate such as menus, footers and licence notices.

Previously seen lines are indexed as sorted runs of 128-bit hashes, stored as bucketed Parquet tables.
Each new batch is sort-merge joined against every run, so the index is never reshuffled or re-sorted
for the join. The remaining hashes are written as a level-0 run. Once a level has `fanout` runs, they
are compacted into one run at the next level, so the number of runs grows only logarithmically.
"""

import json
import math
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.support.runtime import WRITE_SETTINGS, materialize_compressed
from reelmart.llm.support.text import ASCII_SPACE, lower_ascii, row_key, text_or_empty
from reelmart.operators.joins import lookup
from reelmart.scratch import release_materialized, scratch_folder
from reelmart.session import overridden
from reelmart.sources.filesystem import OwnFolder, SharedPath

_MAX_ID = 2**63 - 1

# Spark must use a run's existing sort order, and must not push the join below the shuffle that
# aligns the batch with that run's buckets. Otherwise it re-sorts or shuffles the index.
_BUCKETED_MERGE_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.PushDownLeftSemiAntiJoin",
}


class SortedRun(NamedTuple):
    """Metadata for a bucketed table of `hash` and `owner`, the id of the document that keeps the line."""

    name: str
    level: int
    buckets: int
    rows: int


class LineHashIndex:
    """Single-writer index of line hashes, persisted in `folder` so that a later session can resume.

    Args:
        min_chars: Minimum line length to deduplicate. Must stay the same for a given folder.
        fanout: Number of runs at one level that are compacted into one run at the next.
        bucket_rows: Target number of hashes per bucket file, and therefore per join task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_chars: int = 10,
        fanout: int = 3,
        bucket_rows: int = 500_000,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be 2 or more")
        self._spark = spark
        self._folder = SharedPath(spark, folder).absolute()
        self._min_chars = min_chars
        self._fanout = fanout
        self._bucket_rows = bucket_rows
        self._written: dict[str, OwnFolder] = {}
        manifest_paths = SharedPath(spark, f"{self._folder}/runs-*.json").matches()
        self._batches = len(manifest_paths)
        latest_manifest = (
            json.loads(SharedPath(spark, max(manifest_paths)).read_text())
            if manifest_paths
            else []
        )
        self.runs = [SortedRun(*run) for run in latest_manifest]

    def deduplicate(self, batch_df: DataFrame) -> DataFrame:
        """Remove lines seen in earlier batches or under a smaller id in this batch, and index the rest.

        The output schema matches `dedup_lines`. Replaying a batch, e.g. after a crash, returns the
        same result.
        """
        lines_df = materialize_compressed(hash_lines(batch_df, self._min_chars))
        dropped_df = self.admit(lines_df)
        release_materialized(lines_df)
        return _remove_lines(batch_df, dropped_df)

    def admit(self, lines_df: DataFrame) -> DataFrame:
        """Index a batch from `hash_lines` and return the duplicate line numbers (`dropped`) per `key`."""
        new_hashes_df = lines_df.groupBy("hash").agg(F.min("owner").alias("owner"))
        for run in self.runs:
            seen_df = self._read(run).toDF("seen_hash", "seen_owner").hint("merge")
            is_duplicate = (F.col("hash") == F.col("seen_hash")) & (
                F.col("owner") != F.col("seen_owner")
            )
            new_hashes_df = new_hashes_df.repartition(run.buckets, "hash").join(
                seen_df, is_duplicate, "left_anti"
            )
        with overridden(self._spark, _BUCKETED_MERGE_SETTINGS):
            new_run = self._write(new_hashes_df, level=0, most_rows=lines_df.count())

        duplicates_df = lines_df.join(
            self._read(new_run, bucketed=False), ["hash", "owner"], "left_anti"
        )
        dropped_df = materialize_compressed(
            duplicates_df.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
        )
        self._commit(self._compacted([*self.runs, new_run]))
        return dropped_df

    def _compacted(self, runs: list[SortedRun]) -> list[SortedRun]:
        while len(runs) >= self._fanout and runs[-self._fanout].level == runs[-1].level:
            runs, runs_to_merge = runs[: -self._fanout], runs[-self._fanout :]
            merged_df = reduce(
                DataFrame.union,
                (self._read(run, bucketed=False) for run in runs_to_merge),
            )
            runs.append(
                self._write(
                    merged_df,
                    runs_to_merge[0].level + 1,
                    sum(run.rows for run in runs_to_merge),
                )
            )
        return runs

    def _commit(self, runs: list[SortedRun]) -> None:
        """Atomically commit a new manifest. Obsolete runs are deleted only if this instance wrote them."""
        SharedPath(
            self._spark, f"{self._folder}/runs-{self._batches:09}.json"
        ).create_text(json.dumps(runs))
        self.runs, self._batches = runs, self._batches + 1
        for name in self._written.keys() - {run.name for run in runs}:
            self._written.pop(name).remove()

    def _write(self, hashes_df: DataFrame, level: int, most_rows: int) -> SortedRun:
        folder = OwnFolder(self._spark, self._folder, f"level{level}")
        name = folder.location.rpartition("/")[2]
        n_buckets = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(most_rows / self._bucket_rows),
        )
        writer = (
            hashes_df.repartition(n_buckets, "hash")
            .distinct()
            .write.bucketBy(n_buckets, "hash")
            .sortBy("hash")
        )
        table = _table_name()
        with overridden(self._spark, WRITE_SETTINGS):
            writer.saveAsTable(table, "parquet", path=folder.location)
        n_rows = self._spark.table(table).count()
        self._spark.sql(f"DROP TABLE {table}")
        self._written[name] = folder
        return SortedRun(name, level, n_buckets, n_rows)

    def _read(self, run: SortedRun, bucketed: bool = True) -> DataFrame:
        """Read a run. Spark only gets bucketing metadata from the catalog, so bucketed reads briefly register a table."""
        schema = "hash binary, owner bigint"
        location = f"{self._folder}/{run.name}"
        if not bucketed:
            return self._spark.read.schema(schema).parquet(location)
        table = _table_name()
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        statement = f"CREATE TABLE {table} ({schema}) USING parquet {bucket_spec} LOCATION :location"
        self._spark.sql(statement, {"location": location})
        hashes_df = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return hashes_df


def _table_name() -> str:
    return f"line_run_{uuid4().hex}"


def hash_lines(docs_df: DataFrame, min_chars: int) -> DataFrame:
    """Return the document `key`, `line_no`, `hash` and candidate `owner` for lines of at least `min_chars`."""
    lines_df = docs_df.select(
        row_key().alias("key"), F.split(text_or_empty(), "\n").alias("lines")
    )
    exploded_df = lines_df.select(
        "key", F.posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed_df = exploded_df.withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
    return trimmed_df.filter(F.length("line") >= min_chars).select(
        "key",
        "line_no",
        F.unhex(F.md5(lower_ascii(F.col("line")))).alias("hash"),
        F.coalesce(F.col("key.doc_id").cast("long"), F.lit(_MAX_ID)).alias("owner"),
    )


def dedup_lines(
    docs_df: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the document with the smallest id.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines under `min_chars` code points are kept, as are duplicates within the owning document.
    A null text counts as one empty line and stays null. Rows with the same id are treated as one
    document, as are rows with a null id, which sort last. Each input row produces one output row.

    Documents are processed through a new `LineHashIndex` in `batches` id ranges, which bounds the
    size of each join without affecting the result.

    Returns:
        `row` (a struct of all input columns, with the deduplicated `text`), `n_lines` and `n_dropped`.
    """
    spark = docs_df.sparkSession
    lines_df = materialize_compressed(hash_lines(docs_df, min_chars))
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    split_points = (
        lines_df.agg(F.percentile_approx("owner", quantiles)).first()[0] or []
    )
    folder = OwnFolder(spark, scratch_folder(spark, "lines"), "seen")
    index = LineHashIndex(spark, folder.location, min_chars, fanout)
    dropped_dfs, lower_bound = [], -_MAX_ID - 1
    for upper_bound in sorted({*split_points[:-1], _MAX_ID}):
        dropped_dfs.append(
            index.admit(
                lines_df.filter(F.col("owner").between(lower_bound, upper_bound))
            )
        )
        lower_bound = upper_bound + 1
    release_materialized(lines_df)
    folder.remove()
    return _remove_lines(docs_df, reduce(DataFrame.union, dropped_dfs))


def _remove_lines(docs_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        docs_df.select(row_key().alias("key"), F.struct("*").alias("row")),
        dropped_df,
        ["key"],
        "left",
    )
    joined_df = joined_df.withColumn(
        "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined_df.select(
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
    )
