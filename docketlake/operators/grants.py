"""Column-level read access derived from the log of grant and revoke events.

Access is denied by default. The latest SELECT event per principal and table determines access;
other permissions are ignored. A grant exposes the columns it lists, or all columns if it has no
column list, and always exposes the table's partition keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import last_per_key, with_previous
from docketlake.schemas import IDENTIFIER_COLUMNS

GRANT_KEYS = ("principal_name", "table_name")
EVENT_ORDER = ("event_at", "event_id")


class AccessDenied(PermissionError):
    """Raised when a principal requests a table or column that their grants do not cover."""


@dataclass(frozen=True)
class Grant:
    """SELECT permission on one table, limited to ``column_names`` (None means all columns)."""

    table_name: str
    column_names: tuple[str, ...] | None = None

    def visible_columns(
        self, columns: Sequence[str], partition_keys: Sequence[str]
    ) -> list[str]:
        """Return the ``columns`` that this grant exposes, in table order."""
        if self.column_names is None:
            return list(columns)
        return [
            name
            for name in columns
            if name in self.column_names or name in partition_keys
        ]

    def view(self, table: DataFrame, partition_keys: Sequence[str] = ()) -> DataFrame:
        """Return all rows of ``table``, projected to the visible columns.

        After a plain ``select``, filters and sorts can still resolve the dropped columns. The
        alias prevents that.
        """
        allowed_columns = self.visible_columns(table.columns, partition_keys)
        if not allowed_columns:
            raise AccessDenied(f"The grant shows no column of {self.table_name}")
        return table.select(*allowed_columns).alias(self.table_name)


# Grants for the two default roles on the curated table. Analysts can read neither identifier column.
DIRECTOR_GRANT = Grant("curated_filings")
ANALYST_GRANT = Grant(
    "curated_filings",
    (
        "company",
        "company_standardised",
        "form_type",
        "filing_date",
        "filing_year",
        "primary_document",
    ),
)
# The refined rollups contain no identifiers, so both roles can read all of their columns.
_REFINED_GRANTS = (
    Grant("refined_filings_by_company_year"),
    Grant("refined_filings_by_year"),
)
DEFAULT_ROLE_GRANTS = {
    role: (
        grant,
        Grant("curated_streamed_filings", grant.column_names),
        *_REFINED_GRANTS,
    )
    for role, grant in {"director": DIRECTOR_GRANT, "analyst": ANALYST_GRANT}.items()
}


def filter_select_events(events: DataFrame) -> DataFrame:
    """Filter to SELECT events and replace ``event_kind`` with an ``is_grant`` flag."""
    return events.filter(col("permission") == "SELECT").select(
        *GRANT_KEYS,
        *EVENT_ORDER,
        (col("event_kind") == "grant").alias("is_grant"),
        "column_names",
    )


def get_latest_select_events(events: DataFrame) -> DataFrame:
    """Return the latest SELECT event per principal and table. Supports batch and streaming."""
    return last_per_key(filter_select_events(events), GRANT_KEYS, EVENT_ORDER)


def get_principal_grants(
    events: DataFrame, principal: str, table_names: Sequence[str]
) -> list[Grant]:
    """Return a principal's active grants, at most one for each of ``table_names``."""
    principal_events = events.filter(
        (col("principal_name") == principal) & col("table_name").isin(*table_names)
    )
    return [
        Grant(table_name, None if column_names is None else tuple(column_names))
        for table_name, column_names in get_latest_select_events(principal_events)
        .filter("is_grant")
        .select("table_name", "column_names")
        .collect()
    ]


def with_table_columns(df: DataFrame, catalog: DataFrame, spread_by: str) -> DataFrame:
    """Add ``table_columns``: the ordered catalog columns of ``table_name``, or null if unknown."""
    column_struct = struct("column_ord", "column_name", "is_partition_key")
    table_schemas = (
        catalog.groupBy("table_name", "column_name")
        .agg(
            F.min("column_ord").alias("column_ord"),
            bool_or("is_partition_key").alias("is_partition_key"),
        )
        .groupBy("table_name")
        .agg(sort_array(collect_list(column_struct)).alias("table_columns"))
    )
    return lookup_join(df, table_schemas, ["table_name"], [spread_by])


def visible_columns(is_grant: Column, granted_columns: Column) -> Column:
    """Return the entries of ``table_columns`` that an event exposes, as a non-null array."""

    def is_visible(column: Column) -> Column:
        is_included = granted_columns.isNull() | array_contains(
            granted_columns, column["column_name"]
        )
        return is_grant & (is_included | column["is_partition_key"])

    return coalesce(F.filter("table_columns", is_visible), array())


def with_visible_columns(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``visible``, the columns each event exposes, to ``filter_select_events`` output."""
    return with_table_columns(events, catalog, "event_id").withColumn(
        "visible", visible_columns(col("is_grant"), col("column_names"))
    )


def get_current_access(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per active grant: principal, table, ``granted_at`` and ``visible`` columns."""
    grants = with_visible_columns(
        get_latest_select_events(events).filter("is_grant"), catalog
    )
    return grants.select(*GRANT_KEYS, col("event_at").alias("granted_at"), "visible")


def get_effective_columns(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per principal and column that they can currently read."""
    columns = get_current_access(events, catalog).select(
        *GRANT_KEYS, "granted_at", inline("visible")
    )
    return columns.select(*GRANT_KEYS, "column_name", "column_ord", "granted_at")


def compute_access_periods(
    events: DataFrame,
    catalog: DataFrame,
    column_names: Sequence[str] = IDENTIFIER_COLUMNS,
) -> DataFrame:
    """Compute the continuous periods in which principals could read ``column_names`` in any table.

    Uses a gaps-and-islands approach: events are grouped by the time of the last preceding event
    that left the column unreadable. Each period is a group of consecutive grants plus the event
    that ends the access.
    """
    access_keys = [*GRANT_KEYS, "column_name"]
    latest_per_timestamp = last_per_key(
        filter_select_events(events), [*GRANT_KEYS, "event_at"], ["event_id"]
    )
    audited_columns = array_intersect(
        "table_columns.column_name", lit(list(column_names))
    )
    access_states = (
        with_visible_columns(latest_per_timestamp, catalog)
        .withColumn("column_name", explode(audited_columns))
        .withColumn(
            "readable", array_contains("visible.column_name", col("column_name"))
        )
        .select(*access_keys, "event_at", "readable")
    )
    granted_at = when(col("readable"), col("event_at"))
    revoked_at = when(~col("readable"), col("event_at"))
    return (
        with_previous(
            access_states, access_keys, ["event_at"], revoked_at, "last_closed"
        )
        .groupBy(*access_keys, "last_closed")
        .agg(
            F.min(granted_at).alias("access_from"), F.min(revoked_at).alias("access_to")
        )
        .filter(col("access_from").isNotNull())
        .drop("last_closed")
    )
