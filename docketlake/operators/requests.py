"""Audits of the read request log against the grants and the table layout.

The log may be heavily skewed by principal, so nothing here shuffles all of a principal's
requests to one task: they are pre-aggregated or distributed by request id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lag,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
    zeroifnull,
)

from docketlake.operators import grants
from docketlake.operators.grants import GRANT_KEYS
from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import with_previous
from docketlake.schemas import IDENTIFIER_COLUMNS

SESSION_GAP_MINUTES = 30


def names_identifier() -> Column:
    """Return whether a request lists an identifier column. Never null."""
    return arrays_overlap("column_names", lit(list(IDENTIFIER_COLUMNS))).eqNullSafe(
        True
    )


def with_effective_event(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``in_force``: the principal's latest event on the table as of the request time.

    ``events`` is deduplicated ``filter_select_events`` output with the columns that ``in_force``
    should have. Events and requests are unioned into one timeline, with events first on ties.
    """
    timeline = events.select(
        *GRANT_KEYS,
        col("event_at").alias("requested_at"),
        lit(False).alias("is_request"),
        col("event_id").alias("request_id"),
        struct(*events.drop(*GRANT_KEYS).columns).alias("event"),
    ).unionByName(
        requests.withColumn("is_request", lit(True)), allowMissingColumns=True
    )
    order = ["requested_at", "is_request", "request_id"]
    with_event = with_previous(timeline, GRANT_KEYS, order, col("event"), "in_force")
    return with_event.filter("is_request").select(*requests.columns, "in_force")


def authorize_requests(
    requests: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate each request against the grant in effect when it was made."""
    distinct_requests = requests.select(
        "request_id", "requested_at", *GRANT_KEYS, "column_names"
    ).distinct()
    access_events = grants.with_visible_columns(
        grants.filter_select_events(events).distinct(), catalog
    ).select(
        *GRANT_KEYS, *grants.EVENT_ORDER, col("visible.column_name").alias("visible")
    )
    visible_columns = coalesce("in_force.visible", array())
    returned_columns = coalesce(array_distinct("column_names"), visible_columns)
    decision = (
        when(col("table_columns").isNull(), "unknown_table")
        .when(array_size(visible_columns) == 0, "no_access")
        .when(
            array_size(array_except("column_names", visible_columns)) > 0,
            "column_denied",
        )
        .otherwise("allowed")
    )
    is_allowed = col("decision") == "allowed"
    return (
        grants.with_table_columns(
            with_effective_event(distinct_requests, access_events),
            catalog,
            "request_id",
        )
        .withColumn("decision", decision)
        .select(
            "request_id",
            "decision",
            when(is_allowed, array_size(returned_columns)).alias("n_columns"),
            when(is_allowed, col("in_force.event_id")).alias("grant_event_id"),
        )
    )


def find_missing_grants(
    requests: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find requested columns that would be denied if the current grants were enforced.

    A request without a column list, on a table with no visible columns, is reported under '*'.
    """
    request_counts = (
        requests.filter(col("principal_name").isNotNull())
        .groupBy(*GRANT_KEYS, "column_names")
        .agg(
            count_distinct("request_id").alias("n"), F.max("requested_at").alias("last")
        )
    )
    with_access = lookup_join(
        request_counts,
        grants.get_current_access(events, catalog),
        GRANT_KEYS,
        spread_by=["column_names"],
    )
    visible_columns = coalesce("visible.column_name", array())
    requested_columns = array_intersect("table_columns.column_name", "column_names")
    missing_columns = when(
        array_size("column_names") > 0, array_except(requested_columns, visible_columns)
    ).when(
        col("table_columns").isNotNull() & (array_size(visible_columns) == 0),
        lit(["*"]),
    )
    return (
        grants.with_table_columns(with_access, catalog, "last")
        .withColumn("column_name", explode(missing_columns))
        .groupBy(*GRANT_KEYS, "column_name")
        .agg(F.sum("n").alias("n_requests"), F.max("last").alias("last_requested_at"))
    )


def find_unused_grants(
    requests: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find granted columns, excluding partition keys, that no request has used since the grant."""
    non_partition_columns = F.filter(
        "visible", lambda column: ~column["is_partition_key"]
    )["column_name"]
    access = grants.get_current_access(events, catalog).select(
        *GRANT_KEYS, "granted_at", non_partition_columns.alias("granted")
    )
    # Collect only granted column names, so each set is bounded by the table's column count.
    used_columns = coalesce(array_intersect("granted", "column_names"), "granted")
    usage = (
        lookup_join(requests, access, GRANT_KEYS, spread_by=["request_id"], how="inner")
        .filter(col("requested_at") >= col("granted_at"))
        .select(
            *GRANT_KEYS, "request_id", explode_outer(used_columns).alias("column_name")
        )
        .groupBy(*GRANT_KEYS)
        .agg(
            count_distinct("request_id").alias("n"),
            collect_set("column_name").alias("used"),
        )
    )
    unused_columns = coalesce(array_except("granted", "used"), "granted")
    return (
        access.join(usage, list(GRANT_KEYS), "left")
        .filter(array_size(unused_columns) > 0)
        .select(
            *GRANT_KEYS,
            "granted_at",
            zeroifnull("n").alias("n_requests"),
            array_join(unused_columns, ",").alias("unused_columns"),
        )
    )


def compute_pruning_savings(
    requests: DataFrame, curated: DataFrame, table_name: str = "curated_filings"
) -> DataFrame:
    """Compute the curated rows read per principal and the share saved by partition pruning.

    A cube over year and month holds the row count for every possible filter, with null meaning
    'any'. Its size is bounded by the number of months, so it is broadcast.
    """
    monthly_counts = curated.groupBy("year", "month").count()
    counts_by_filter = monthly_counts.cube("year", "month").agg(
        F.sum("count").alias("n_rows")
    )
    year = col("filter_year")
    month = col("filter_month")
    request_count = col("n")
    full_scan_rows = (
        col("n_requests").cast("double") * monthly_counts.agg(F.sum("count")).scalar()
    )
    return (
        requests.filter(col("table_name") == table_name)
        .groupBy("principal_name", year, month)
        .agg(count_distinct("request_id").alias("n"))
        .join(
            broadcast(counts_by_filter),
            year.eqNullSafe(col("year")) & month.eqNullSafe(col("month")),
            "left",
        )
        .groupBy("principal_name")
        .agg(
            F.sum(request_count).alias("n_requests"),
            F.sum(
                when(year.isNull() & month.isNull(), request_count).otherwise(0)
            ).alias("n_full_scans"),
            F.sum(request_count * zeroifnull("n_rows")).alias("rows_read"),
        )
        .withColumn("saved_share", 1 - col("rows_read") / full_scan_rows)
    )


def aggregate_activity_slots(
    requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each principal's requests into tumbling windows (slots) of ``gap_minutes``.

    Requests in the same slot always belong to the same session, so sessions can be built from
    the slots alone. Supports streaming.
    """
    return (
        requests.filter(col("principal_name").isNotNull())
        .withColumn("names_id", names_identifier())
        .select("request_id", "principal_name", "requested_at", "names_id")
        .dropDuplicates(["request_id"])
        .groupBy("principal_name", window("requested_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count("*").alias("n_requests"),
            count_if("names_id").alias("n_identifier_requests"),
        )
        .withColumn("slot_start", col("window.start"))
        .drop("window")
    )


def merge_slots_into_sessions(
    slots: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge the output of ``aggregate_activity_slots`` into sessions.

    A gap of exactly ``gap_minutes`` does not start a new session.
    """
    principal_window = Window.partitionBy("principal_name").orderBy("slot_start")
    session_expiry = lag("last_at").over(principal_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        slots.withColumn("starts_session", col("first_at") > session_expiry)
        .withColumn("session", count_if("starts_session").over(principal_window))
        .groupBy("principal_name", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_identifier_requests").alias("n_identifier_requests"),
        )
        .drop("session")
    )
