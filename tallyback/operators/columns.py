"""Column transformations that conform a DataFrame to an expected schema. None of them shuffle."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tallyback.functions.text import NULL_TOKENS, clean_cell, quoted, snake_case


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Convert column names to snake case, raising ``ValueError`` if any of them collide."""
    names = [snake_case(column) for column in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column labels {df.columns} clash once normalized: {duplicates}"
        )
    return df if names == df.columns else df.toDF(*names)


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each missing canonical column, rename the first matching alias to the canonical name."""
    existing_columns = set(df.columns)
    renames = {}
    for canonical, candidates in aliases.items():
        source_name = next(
            (name for name in (canonical, *candidates) if name in existing_columns),
            canonical,
        )
        if source_name != canonical:
            renames[source_name] = canonical
    return df.withColumnsRenamed(renames) if renames else df


def ensure_columns(
    df: DataFrame,
    column_types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add any missing columns from ``column_types``, filled with their default value or null."""
    missing_columns = {
        name: lit((defaults or {}).get(name)).cast(data_type)
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def trim_strings(df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens with null and trim whitespace from all other string values."""
    return df.withColumns(
        {name: clean_cell(name, null_tokens) for name in string_columns(df)}
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Catalyst inlines a projected expression into every filter pushed down through it. A single-row
    generator blocks that predicate pushdown without breaking whole-stage code generation.
    """
    temp_names = {name: f"_computed_{index}" for index, name in enumerate(columns)}
    computed_df = df.select(
        "*", inline(array(struct(*columns.values()))).alias(*temp_names.values())
    )
    output_names = dict.fromkeys([*df.columns, *columns])
    return computed_df.selectExpr(
        *(f"{quoted(temp_names.get(n, n))} AS {quoted(n)}" for n in output_names)
    )
