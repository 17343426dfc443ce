"""Read, parse and write CSV records with standard quoting, held as raw text in the `line_text` column."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.session import task_count
from reelmart.sources.filesystem import SharedPath
from reelmart.tables import CsvLayout

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_CONTENT}")?[^,]*+)'
_WELL_FORMED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",][^,]*+)?+'

_LEAST_TASK_BYTES = 10_000
_MOST_TASK_BYTES = 64_000_000

# `monotonically_increasing_id` stores the zero-based row number within a partition in its lowest 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def split_records(
    records: DataFrame, column_names: Iterable[str], keep_blank: bool = False
) -> DataFrame:
    """Parse each record into string columns, named by position, and add its `field_count`.

    Unlike a file scan, this reports the actual number of fields in each record. Blank records are
    dropped unless `keep_blank` is true.
    """
    line = F.col("line_text")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD)
    )
    fields = F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )
    field_columns = (
        F.nullif(F.get("_fields", i), F.lit("")).alias(name)
        for i, name in enumerate(column_names)
    )
    # Using a generator (explode) makes Spark split the record once, not once per field that a filter references.
    split_df = records.filter((F.trim(line) != "") | keep_blank).withColumn(
        "_fields", F.explode(F.array(fields))
    )
    return split_df.select(
        *records.columns, F.size("_fields").alias("field_count"), *field_columns
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its `file` hash, input `split` offset and position in the split (`place`)."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line_text"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )


def _preceding_splits_window() -> WindowSpec:
    return (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _header_position() -> Column:
    """Aggregate a split to the position of the file's first non-blank line, or null if the split lacks it."""
    first_non_blank = F.min(F.when(F.col("line_text").rlike(r"[^ \r]"), F.col("place")))
    return F.when(
        F.count(first_non_blank).over(_preceding_splits_window()) == 0, first_non_blank
    ).alias("header_place")


def _strip_carriage_return(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, including blank ones, skipping each file's header."""
    lines = _read_lines_with_position(spark, path)
    headers = lines.groupBy("file", "split").agg(_header_position())
    data_lines = lines.join(
        headers, F.col("place") == F.col("header_place"), "left_anti"
    )
    return data_lines.select(_strip_carriage_return(F.col("line_text")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records whose quoted fields may span lines, skipping each file's header.

    Spark's multi-line reader reads a whole file in one task, and an unclosed quote consumes the
    records after it. This reader keeps files splittable and joins lines only if the result is
    correctly quoted. Any other line becomes its own record, so it cannot corrupt other records.
    """
    num_partitions = task_count(
        spark,
        SharedPath(spark, path).total_bytes(),
        _LEAST_TASK_BYTES,
        _MOST_TASK_BYTES,
    )
    lines = _assign_chunks(
        _with_quote_state(_read_lines_with_position(spark, path))
    ).repartition(num_partitions, "file", "chunk")
    chunk_window = Window.partitionBy("file", "chunk").orderBy("split", "place")

    # To tell whether a quoted field is open after a line, take the state after the last `settles`
    # line and flip it once for each line that has toggled it since.
    toggle_count = F.count_if(F.col("opens") & F.col("closes")).over(chunk_window)
    parity_offset = F.when(
        F.col("settles"), F.col("opens").cast("int") - F.col("toggles")
    )
    is_open = (
        F.zeroifnull(F.last(parity_offset, True).over(chunk_window)) + F.col("toggles")
    ) % 2 == 1
    is_continuation = F.lag("is_open", default=False).over(chunk_window) & (
        F.col("continues") | F.col("closes")
    )
    lines = (
        lines.withColumn("toggles", toggle_count)
        .withColumn("is_open", is_open)
        .withColumn("follows", is_continuation)
    )
    lines = lines.withColumn("record", F.count_if(~F.col("follows")).over(chunk_window))

    is_unterminated = F.bool_and("is_open").over(
        Window.partitionBy("file", "chunk", "record")
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "place", "line_text"))
    )["line_text"]
    return (
        lines.withColumn("alone", F.when(is_unterminated, F.col("place")))
        .groupBy("file", "chunk", "record", "alone")
        .agg(
            F.array_join(sorted_lines, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
        .filter(~F.col("is_header"))
        .select(_strip_carriage_return(F.col("text")))
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line can open, continue or close a multi-line record.

    `settles` is true when the quote state after the line does not depend on earlier lines.
    """
    line = F.col("line_text")
    tail_pattern = rf'{_QUOTED_CONTENT}"(?:,{_WELL_FORMED_FIELD}(?=,|\r?\z))*+'
    quote_flags = {
        "opens": line.rlike(rf'\A(?:{_WELL_FORMED_FIELD},)*+"{_QUOTED_CONTENT}\z'),
        "continues": line.rlike(rf'\A(?:{tail_pattern},")?{_QUOTED_CONTENT}\z'),
        "closes": line.rlike(rf"\A{tail_pattern}\r?\z"),
    }
    determines_state = F.when(F.col("opens"), ~F.col("closes")).otherwise(
        ~F.col("continues")
    )
    return lines.withColumns(quote_flags).withColumn("settles", determines_state)


def _assign_chunks(lines: DataFrame) -> DataFrame:
    """Add `is_header` and a `chunk` ID such that no record spans two chunks.

    Each chunk corresponds to an input split. If a split may start inside a quoted field, its
    leading lines are assigned to the previous chunk.
    """
    position = F.col("place")
    is_boundary = F.col("settles") & ~F.col("continues")
    splits = lines.groupBy("file", "split").agg(
        _header_position(),
        F.min(F.when(is_boundary, position + F.col("closes").cast("int"))).alias(
            "own_from"
        ),
        F.max_by("opens", F.when(F.col("opens") | ~F.col("continues"), position)).alias(
            "may_end_open"
        ),
    )
    may_start_open = F.last("may_end_open", True).over(_preceding_splits_window())
    splits = splits.withColumn(
        "own_from", F.when(may_start_open, F.col("own_from")).otherwise(0)
    )
    previous_chunk = F.max(F.when(F.col("own_from").isNotNull(), F.col("split"))).over(
        _preceding_splits_window()
    )
    chunk = F.when(position >= F.col("own_from"), F.col("split")).otherwise(
        F.col("chunk_before")
    )
    joined_df = lines.join(
        splits.withColumn("chunk_before", previous_chunk), ["file", "split"], "left"
    )
    return joined_df.withColumns(
        {"chunk": chunk, "is_header": position.eqNullSafe(F.col("header_place"))}
    )


def write_records(records: DataFrame, base_path: str, layout: CsvLayout) -> None:
    """Append the records unchanged to the layout's directory, with a header in each file."""
    spark = records.sparkSession
    output_dir = layout.path(base_path)
    header = ",".join(layout.columns) + "\n"
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    lines = records.select(
        F.concat(F.when(is_first_row, header).otherwise(""), "line_text")
    )
    lines.write.option("maxRecordsPerFile", 0).mode("append").text(output_dir)
    if not SharedPath(spark, output_dir).total_bytes():
        SharedPath(spark, f"{output_dir}/header.txt").create_text(header)
