"""Validate provider-specific CSV files and conform them to a canonical schema.

Each input file is a row of ``(file_id, kind, received_at, body)``. Its header is attached to every
record as an array, so any number of layouts can be processed in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    min_by,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from tallyback.functions import csv_text
from tallyback.functions.months import month_key
from tallyback.functions.text import snake_case_array, to_sql_literals
from tallyback.operators.columns import compute_once
from tallyback.operators.joins import lookup_join
from tallyback.plans.layouts import ALIASES, UNKNOWN_NAME
from tallyback.plans.silver import clean_feed, parse_values, with_unified_parent
from tallyback.plans.standardize import with_integer_ids
from tallyback.workspace import materialize, get_split_size

REBATE_COLUMNS = (
    "transaction_id",
    "affiliate_id",
    "partner_id",
    "tran_date",
    "memo",
    "net_amount",
    "rebate_date",
    "gross_sales",
)
AFFILIATE_COLUMNS = (
    "affiliate_id",
    "affiliate_name",
    "parent_id",
    "state",
    "program_tier",
)
PARTNER_COLUMNS = ("partner_id", "partner_name", "partner_type")

# Up to this size, parsing a file in one task is faster than shuffling its records.
_MIN_TASK_BYTES = 2**19


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and its header as ``labels``, ``normalized`` and ``canonical``.

    Statuses, in order of precedence, are empty, broken, header_clash, resent and accepted. Already
    validated input is returned unchanged, so a job can materialize it once for all its outputs.
    """
    if "canonical" in files.columns:
        return files
    # Detect duplicates by content hash, and join back only the small set of duplicate file IDs.
    originals = files.groupBy("kind", sha2("body", 256)).agg(
        min_by("file_id", struct("received_at", "file_id")).alias("file_id")
    )
    duplicates = files.selectExpr("file_id", "true AS is_copy").join(
        originals, "file_id", "anti"
    )
    body = col("body")
    with_header = lookup_join(files, duplicates, ["file_id"]).withColumn(
        "header", csv_text.first_record(body)
    )
    labels = transform(csv_text.split_fields(col("header")), csv_text.unquoted)
    with_labels = compute_once(with_header, {"labels": labels})
    status = (
        when(csv_text.has_no_record(body), "empty")
        .when(~csv_text.has_valid_quoting(body), "broken")
        .when(
            expr("size(array_distinct(normalized)) < size(normalized)"), "header_clash"
        )
        .when(col("is_copy"), "resent")
        .otherwise("accepted")
    )
    normalized = with_labels.withColumn("normalized", snake_case_array("labels"))
    validated_files = compute_once(
        normalized, {"status": status, "canonical": _canonical_names()}
    )
    return validated_files.drop("header", "is_copy")


def _canonical_names() -> Column:
    """Map each alias to its canonical name, unless the file has that name or a higher-priority alias."""
    cases = []
    for kind, aliases_by_column in ALIASES.items():
        for canonical, aliases in aliases_by_column.items():
            best_match = f"get(array_intersect(array({to_sql_literals([canonical, *aliases])}), normalized), 0)"
            cases.append(
                f"WHEN kind = '{kind}' AND name = {best_match} THEN '{canonical}'"
            )
    return expr(f"transform(normalized, name -> CASE {' '.join(cases)} ELSE name END)")


def header_mapping(validated_files: DataFrame) -> DataFrame:
    """Return one row per header label of each accepted file, with its normalized and canonical names."""
    return (
        validated_files.filter("status = 'accepted'")
        .selectExpr("file_id", "posexplode(arrays_zip(labels, normalized, canonical))")
        .selectExpr(
            "file_id",
            "pos + 1 AS position",
            "col.labels AS label",
            "col.normalized AS normalized_name",
            "col.canonical AS canonical_name",
        )
    )


def inspect_files(validated_files: DataFrame) -> DataFrame:
    """Return one row per file with its status, record counts (if accepted) and ``rejected`` content.

    A record is valid if its field count matches the header's. ``rejected`` lists the malformed
    records or, for a rejected file, its entire body with a null record number.
    """

    def annotate_record(record: Column, index: Column) -> Column:
        field_count_diff = size(csv_text.split_fields(record)) - size("labels")
        return struct(
            index.alias("number"),
            field_count_diff.alias("surplus"),
            record.alias("text"),
        )

    def build_rejection(record_no: Column, reason: Column, content: Column) -> Column:
        return struct(
            record_no.cast("bigint").alias("record_no"),
            reason.alias("reason"),
            content.alias("content"),
        )

    def build_record_rejection(record: Column) -> Column:
        reason = when(record["surplus"] < 0, "too_few_fields").otherwise(
            "too_many_fields"
        )
        return build_rejection(record["number"], reason, record["text"])

    records = when(col("status") == "accepted", csv_text.split_records(col("body")))
    malformed_records = F.filter(
        transform("records", annotate_record), lambda record: record["surplus"] != 0
    )
    file_rejection = array(build_rejection(lit(None), col("status"), col("body")))
    return (
        validated_files.withColumn("records", records)
        .withColumn("misfits", malformed_records)
        .select(
            "file_id",
            "kind",
            "status",
            (array_size("records") - 1 - array_size("misfits"))
            .cast("bigint")
            .alias("good_records"),
            array_size("misfits").cast("bigint").alias("bad_records"),
            coalesce(
                transform("misfits", build_record_rejection), file_rejection
            ).alias("rejected"),
        )
    )


def build_quarantine_records(inspected_files: DataFrame) -> DataFrame:
    """Return one row per rejected file or malformed record, with its full raw text."""
    return inspected_files.select("file_id", inline("rejected"))


def _column_index(name: Column | str) -> Column:
    """Return a column's zero-based index in the canonical header, or -1 if it is missing."""
    return array_position("canonical", name).cast("int") - 1


def _get_large_file_threshold(files: DataFrame) -> int | None:
    """Return the target bytes per task, or ``None`` if no file exceeds that size."""
    spark = files.sparkSession
    file_size = octet_length("body")
    max_bytes, total_bytes = files.agg(
        zeroifnull(F.max(file_size)), zeroifnull(F.sum(file_size))
    ).first()
    threshold = min(
        get_split_size(spark),
        max(total_bytes // spark.sparkContext.defaultParallelism, _MIN_TASK_BYTES),
    )
    return threshold if max_bytes > threshold else None


def _explode_data_records(
    files: DataFrame, large_file_threshold: int | None
) -> DataFrame:
    """Explode files into one row per non-header ``record``, repartitioning only large files' records."""

    def explode_records(df: DataFrame) -> DataFrame:
        indexed_records = posexplode(csv_text.split_records(col("body"))).alias(
            "record_no", "record"
        )
        return df.select("*", indexed_records).drop("body").filter("record_no > 0")

    if large_file_threshold is None:
        return explode_records(files)
    is_large_file = octet_length("body") > large_file_threshold
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = explode_records(files.filter(is_large_file)).repartition(
        num_partitions, "file_id", "record_no"
    )
    return explode_records(files.filter(~is_large_file)).unionByName(repartitioned)


def _select_valid_records(
    files: DataFrame,
    kind: str,
    columns: Sequence[str],
    *extra_exprs: Column | str,
    **file_exprs: Column,
) -> DataFrame:
    """Select ``columns`` and ``extra_exprs`` from valid records of ``kind``; missing columns are null.

    Column indexes and ``file_exprs`` are computed once per file. ``extra_exprs`` may reference those,
    the output columns of ``validate_files`` and a record's ``fields``.
    """
    feed_files = files.filter(col("kind") == kind)
    accepted = validate_files(feed_files).filter("status = 'accepted'")
    layout = {
        "indexes": transform(lit(list(columns)), _column_index),
        "width": size("canonical"),
    }
    records = _explode_data_records(
        compute_once(accepted, layout | file_exprs),
        _get_large_file_threshold(feed_files),
    )
    parsed = compute_once(records, {"fields": csv_text.split_fields(col("record"))})
    valid_records = parsed.filter("size(fields) = width").select(
        "file_id",
        col("record_no").cast("bigint"),
        *(
            expr(f"get(fields, indexes[{index}]) AS {name}")
            for index, name in enumerate(columns)
        ),
        *extra_exprs,
    )
    return valid_records.withColumns(
        {name: csv_text.unquoted(col(name)) for name in columns}
    )


def conform_rebate_feeds(files: DataFrame) -> DataFrame:
    """Parse rebate files into typed lines. ``extra_columns`` maps unknown columns to their values."""
    unknown_columns = array_except("canonical", lit(list(REBATE_COLUMNS)))
    layout = {
        "unknown": map_from_arrays(
            unknown_columns, transform(unknown_columns, _column_index)
        ),
        "has_rebate_date": array_contains("canonical", "rebate_date"),
    }
    extra_columns = transform_values(
        "unknown", lambda _, index: csv_text.unquoted(get("fields", index))
    )
    extra_exprs = ("has_rebate_date", extra_columns.alias("extra_columns"))
    records = _select_valid_records(
        files, "rebate", REBATE_COLUMNS, *extra_exprs, **layout
    )
    lines = with_integer_ids(
        parse_values(clean_feed(records, "rebate")), "affiliate_id", "partner_id"
    )
    dated_lines = lines.withColumn(
        "counted_on", expr("if(has_rebate_date, rebate_date, tran_date)")
    )
    month = month_key("counted_on").alias("rebate_month")
    return dated_lines.select(
        "file_id", "record_no", *REBATE_COLUMNS, month, "extra_columns"
    )


def conform_affiliate_feeds(files: DataFrame) -> DataFrame:
    """Parse roster files into typed rows. ``carried`` lists the columns in each row's source file."""
    source_columns = col("canonical").alias("carried")
    records = _select_valid_records(
        files, "affiliate", AFFILIATE_COLUMNS, "received_at", source_columns
    )
    shops = with_unified_parent(clean_feed(records, "affiliate"))
    return with_integer_ids(
        shops, "affiliate_id", "parent_id", "unified_parent_id", "program_tier"
    )


def conform_dimension_feeds(files: DataFrame) -> DataFrame:
    """Union roster and supplier records into one schema, retaining duplicate and null IDs."""
    files = materialize(
        validate_files(files.filter("kind IN ('affiliate', 'partner')"))
    )
    shops = conform_affiliate_feeds(files).selectExpr(
        "file_id",
        "record_no",
        "'affiliate' AS kind",
        "affiliate_id AS entity_id",
        f"if(array_contains(carried, 'affiliate_name'), affiliate_name, '{UNKNOWN_NAME}') AS entity_name",
        "parent_id",
        "unified_parent_id",
        "state",
        "program_tier",
    )
    partners = clean_feed(
        _select_valid_records(files, "partner", PARTNER_COLUMNS), "partner"
    )
    suppliers = with_integer_ids(partners, "partner_id").selectExpr(
        "file_id",
        "record_no",
        "'partner' AS kind",
        "partner_id AS entity_id",
        "partner_name AS entity_name",
        "partner_type",
    )
    return shops.unionByName(suppliers, allowMissingColumns=True)
