"""Parse CSV files of any size in parallel, including records with multiline fields.

Each line starts either inside or outside a quoted field. Most lines leave this quote state unchanged.
The rest *set* or *flip* it, so every line's state can be derived from those few events: first within
each file split, then across splits. Only the lines of multiline records need to be grouped and
merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallyback.functions.csv_text import (
    ends_inside_quotes,
    is_single_record,
    split_fields,
)
from tallyback.operators.joins import lookup_join
from tallyback.sources.filesystem import ZSTD_PARQUET_OPTIONS
from tallyback.workspace import is_small, materialize, release_materialized

_SPLIT_KEYS = ["file", "split"]
_ITEM_COLUMNS = [f"item_{index}" for index in range(12)]


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed unambiguously, since guessing could lose or corrupt rows."""

    def __init__(self, file: str, reason: str):
        super().__init__(f"{file}: {reason}")
        self.file, self.reason = file, reason


def to_item_columns(array: str) -> list[Column]:
    """Expand a string array into one column per leading item, plus an overflow array for any others.

    This stores similar values together, which Parquet compresses far better than whole lines.
    """
    overflow = f"if(size({array}) > {len(_ITEM_COLUMNS)}, slice({array}, {len(_ITEM_COLUMNS) + 1}, size({array}) - {len(_ITEM_COLUMNS)}), NULL)"
    return [
        *(get(array, index).alias(name) for index, name in enumerate(_ITEM_COLUMNS)),
        expr(overflow).alias("more_items"),
    ]


def item(index: int) -> str:
    """Return the SQL expression for one item of an array expanded by ``to_item_columns``."""
    return (
        _ITEM_COLUMNS[index]
        if index < len(_ITEM_COLUMNS)
        else f"get(more_items, {index - len(_ITEM_COLUMNS)})"
    )


def from_item_columns() -> Column:
    """Rebuild an array expanded by ``to_item_columns``, dropping null items."""
    return array_compact(
        concat(F.array(*_ITEM_COLUMNS), coalesce("more_items", F.array()))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the lines of a file or folder so the source is scanned only once.

    ``row`` is unique, and consecutive within each ``split`` of each ``file``. The text is stored as
    item columns and a ``line_end``. A line that is a valid record on its own is split into ``width``
    fields, still quoted. Any other line is stored as a single item with a null width.
    """
    line = col("value")
    text = _strip_line_ending("value")
    opens_quote = line.contains('"') & ends_inside_quotes(line)
    closes_quote = line.contains('"') & is_single_record(concat(lit('"'), line))
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        # A second trailing CR may not belong to any field, so splitting could make the line unrecoverable.
        when(~text.endswith("\r"), _split_fields(text)).alias("fields"),
        text.alias("text"),
        when(line.endswith("\r"), "\r").otherwise("").alias("line_end"),
        opens_quote.alias("opens"),
        closes_quote.alias("closes"),
    )
    parsed_lines = lines.withColumns(
        {"width": array_size("fields"), "pieces": coalesce("fields", F.array("text"))}
    )
    return materialize(
        parsed_lines.select("*", *to_item_columns("pieces")).drop(
            "fields", "text", "pieces"
        ),
        **ZSTD_PARQUET_OPTIONS,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's still-quoted fields as item columns, with the position of its first line.

    ``width`` is the field count, or null if the quoting is invalid. Empty lines are skipped. Records
    may end in LF or CRLF, and line endings inside a field are preserved. Single-line records are not
    materialized again unless separating them from multiline records requires a shuffle.
    """
    lines = read_lines(spark, path)
    multiline_rows = (
        None if lines.filter("opens").isEmpty() else _find_multiline_rows(lines)
    )
    if multiline_rows is None:
        tagged_lines = lines.withColumn("first_row", lit(None).cast("bigint"))
    else:
        tagged_lines = lookup_join(lines, multiline_rows, ["row"])
    needs_merge = "first_row IS NOT NULL OR width IS NULL"
    merged_records = _merge_multiline_records(tagged_lines.filter(needs_merge))
    # A single predicate prevents partial pushdown below the join, so both branches can reuse its shuffle.
    is_single_line = (
        f"coalesce(NOT ({needs_merge}) AND (width > 1 OR {item(0)} != ''), false)"
    )
    single_line_records = tagged_lines.filter(is_single_line).select(
        *merged_records.columns
    )
    if multiline_rows is None or is_small(multiline_rows):
        return single_line_records.unionByName(
            materialize(merged_records, **ZSTD_PARQUET_OPTIONS)
        )
    records = materialize(
        single_line_records.unionByName(merged_records), **ZSTD_PARQUET_OPTIONS
    )
    release_materialized(lines)
    return records


def _strip_line_ending(column: str) -> Column:
    return expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _split_fields(text: Column) -> Column:
    """Split the text into fields, or return null if it is not a single, correctly quoted record."""
    return when(~text.contains('"') | is_single_record(text), split_fields(text))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines with the same ``first_row`` into one record. A line with a null ``first_row`` is its own record."""
    line = concat(concat_ws(",", *_ITEM_COLUMNS, "more_items"), "line_end").alias(
        "text"
    )
    return (
        lines.groupBy("file", coalesce("first_row", "row").alias("start"))
        .agg(sort_array(collect_list(struct("split", "row", line))).alias("parts"))
        .selectExpr(
            "file",
            "parts[0].split AS split",
            "start AS row",
            r"array_join(parts.text, '\n') AS text",
        )
        .withColumn("fields", _split_fields(_strip_line_ending("text")))
        .select(
            *_SPLIT_KEYS,
            "row",
            array_size("fields").alias("width"),
            *to_item_columns("fields"),
        )
    )


def _find_multiline_rows(lines: DataFrame) -> DataFrame:
    """Map each ``row`` of a multiline record to that record's ``first_row``."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("row")
    # This window processes only one row per split.
    file_window = Window.partitionBy("file").orderBy("split")

    split_bounds = lines.groupBy(*_SPLIT_KEYS).agg(
        (F.min("row") - 1).alias("row"), F.max("row").alias("last_row")
    )
    transitions = lines.filter("opens OR closes").selectExpr(
        *_SPLIT_KEYS,
        "row",
        "opens AND closes AS flips",
        "if(opens = closes, NULL, opens) AS sets",
    )
    events = _accumulate_quote_state(
        transitions.unionByName(split_bounds, allowMissingColumns=True), split_window
    )
    end_row = coalesce(
        lead("row").over(split_window), F.max("last_row").over(split_window)
    )
    events = materialize(events.withColumn("until", end_row))

    net_effect = expr(
        "max_by(struct(flipped AS flips, implied != flipped AS sets), row) AS effect"
    )
    splits = _accumulate_quote_state(
        events.groupBy(*_SPLIT_KEYS).agg(net_effect).select(*_SPLIT_KEYS, "effect.*"),
        file_window,
    )
    splits = splits.selectExpr(
        *_SPLIT_KEYS, "coalesce(implied, false) != flipped AS ends_inside"
    ).select(
        *_SPLIT_KEYS,
        lag("ends_inside", default=False).over(file_window).alias("starts_inside"),
        (col("ends_inside") & lead("split").over(file_window).isNull()).alias(
            "never_closed"
        ),
    )
    splits = materialize(splits)
    if unclosed_quote := splits.filter("never_closed").first():
        raise MalformedCsvError(unclosed_quote.file, "a quote is never closed")

    quoted_ranges = (
        events.join(splits, _SPLIT_KEYS)
        .withColumn("inside", expr("coalesce(implied, starts_inside) != flipped"))
        .withColumn(
            "begins", col("inside") & ~lag("inside", default=True).over(split_window)
        )
        .withColumn("begun", F.max(when(col("begins"), col("row"))).over(split_window))
        .filter("inside")
    )
    previous_start = last(F.max("begun"), ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_start_by_split = quoted_ranges.groupBy(*_SPLIT_KEYS).agg(
        previous_start.alias("begun_earlier")
    )
    return materialize(
        quoted_ranges.join(previous_start_by_split, _SPLIT_KEYS)
        .filter("begins OR row < until")
        .selectExpr(
            "explode(sequence(if(begins, row, row + 1), until)) AS row",
            "coalesce(begun, begun_earlier) AS first_row",
        )
    )


def _accumulate_quote_state(events: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the running parity of state flips (``flipped``) and the inferred initial state (``implied``).

    The quote state after an event is ``implied != flipped``. ``implied`` is null until an event sets
    the state, in which case callers substitute the actual initial state.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_parity = events.withColumn(
        "flipped", count_if("flips").over(running_window) % 2 == 1
    )
    return with_parity.withColumn(
        "implied", last(expr("sets != flipped"), ignorenulls=True).over(running_window)
    )
