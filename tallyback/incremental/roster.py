"""Shop roster, updated incrementally from delivered files that each contain a subset of its columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyback.plans.feeds import conform_affiliate_feeds
from tallyback.sources.versioned import VersionedTable
from tallyback.workspace import materialize

_ATTRIBUTE_TYPES = {
    "affiliate_name": "string",
    "parent_id": "bigint",
    "state": "string",
    "program_tier": "bigint",
}
_RECORD_POSITION_TYPE = (
    "struct<received_at: timestamp_ntz, file_id: bigint, record_no: bigint>"
)
_SCHEMA = "affiliate_id bigint, " + ", ".join(
    f"{name} {data_type}, {name}_from {_RECORD_POSITION_TYPE}"
    for name, data_type in _ATTRIBUTE_TYPES.items()
)


class RosterStore:
    """Stores one row per shop, tracking the source record that set each attribute.

    A value is only overwritten by a later record, so applying deliveries is idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _SCHEMA, ["affiliate_id"])

    def start(self, roster: DataFrame) -> None:
        """Initialize the table from a standardized roster. Does nothing if already initialized."""
        null_positions = (
            f"cast(NULL AS {_RECORD_POSITION_TYPE}) AS {name}_from"
            for name in _ATTRIBUTE_TYPES
        )
        shops = roster.filter("affiliate_id IS NOT NULL")
        self._table.replace(
            0, shops.selectExpr("affiliate_id", *_ATTRIBUTE_TYPES, *null_positions)
        )

    def apply(self, files: DataFrame) -> None:
        """Upsert shops, updating only the columns present in each roster file, including explicit nulls."""
        position = "struct(received_at, file_id, record_no)"
        incoming = (
            conform_affiliate_feeds(files)
            .filter("affiliate_id IS NOT NULL")
            .selectExpr(
                "affiliate_id",
                *_ATTRIBUTE_TYPES,
                *(
                    f"if(array_contains(carried, '{name}'), {position}, NULL) AS {name}_from"
                    for name in _ATTRIBUTE_TYPES
                ),
            )
        )
        changes = materialize(_get_latest_values(incoming))
        merged = _get_latest_values(changes.unionByName(self._table.read(only=changes)))
        self._table.upsert(self._table.next_version(), merged)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._table.read(as_of).select("affiliate_id", *_ATTRIBUTE_TYPES)

    def compared_with_start(self) -> DataFrame:
        """Return the roster with each shop's ``change_type`` since version 0: inserted, updated or unchanged."""
        attributes = struct(*_ATTRIBUTE_TYPES)
        baseline = self.read(as_of=0).select("affiliate_id", attributes.alias("start"))
        change_type = (
            when(col("start").isNull(), "inserted")
            .when(col("start") == attributes, "unchanged")
            .otherwise("updated")
        )
        joined = self.read().join(baseline, "affiliate_id", "left")
        return joined.withColumn("change_type", change_type).drop("start")


def _get_latest_values(df: DataFrame) -> DataFrame:
    """Return the latest value of each attribute for each shop.

    Nulls sort first, so a delivered null overrides an initial value, which overrides a missing column.
    """
    latest = {name: F.max(struct(f"{name}_from", name)) for name in _ATTRIBUTE_TYPES}
    return df.groupBy("affiliate_id").agg(
        *(
            latest[name][field].alias(field)
            for name in _ATTRIBUTE_TYPES
            for field in (name, f"{name}_from")
        )
    )
