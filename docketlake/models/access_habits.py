"""Baseline each principal's table, column and hourly access, and flag anomalous requests."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    hour,
    isnotnull,
    lit,
    log2,
    pmod,
    row_number,
    sort_array,
    transform,
    when,
)

from docketlake.functions.text import empty_if_null
from docketlake.operators.grants import GRANT_KEYS, filter_select_events
from docketlake.operators.joins import lookup_join
from docketlake.operators.requests import names_identifier, with_effective_event
from docketlake.workspace import checkpoint_to_parquet

_OBSERVATION_KEYS = ["principal_name", "trait", "day"]
# Sentinel feature added to every request, used to count a principal's active days.
_ACTIVE = "active"
# Activity in one hour also counts towards this many hours on either side.
_HOUR_TOLERANCE = 1
# Prior strength: the global baseline counts as this many days of a principal's own history.
_PRIOR_DAYS = 2


def detect_anomalous_requests(
    requests: DataFrame,
    grant_events: DataFrame,
    catalog: DataFrame,
    since: date | None = None,
    max_probability: float = 0.01,
) -> DataFrame:
    """Return requests that deviate from earlier days' access patterns, from ``since`` if given.

    A request's features are its table, columns and hour. A feature's probability is the fraction
    of the principal's earlier active days on which it occurred; counting days stops a single burst
    from skewing the baseline. It is smoothed towards the rate across all principals, which is the
    only estimate for a new principal.

    Features below ``max_probability`` are listed in ``reasons``, and ``surprise`` is the surprisal
    of the rarest one in bits. ``kind`` is 'unknown_name' if they are all names missing from the
    catalog, such as typos, and 'changed_habit' otherwise. ``had_grant`` and ``names_identifier``
    help with triage.
    """
    enriched = (
        requests.filter(col("principal_name").isNotNull())
        .withColumn("day", col("requested_at").cast("date"))
        .withColumn("names_identifier", names_identifier())
    )
    scored = _with_probability(
        checkpoint_to_parquet(_daily_observations(enriched), "habits")
    )
    rare_features = scored.filter(col("probability") < max_probability)
    rare_features = checkpoint_to_parquet(
        rare_features.join(_catalog_features(catalog), "trait", "left"), "rare_traits"
    )

    request_cols = ["request_id", "requested_at", *GRANT_KEYS, "names_identifier"]
    in_scope = enriched if since is None else enriched.filter(col("day") >= since)
    features = in_scope.select(
        *request_cols,
        "day",
        explode(_request_features(hour_tolerance=0)).alias("trait")
    )
    is_known = isnotnull("is_known") | col("trait").startswith("hour ")
    flagged = (
        lookup_join(
            features,
            rare_features,
            _OBSERVATION_KEYS,
            spread_by=["request_id"],
            how="inner",
        )
        .groupBy(*request_cols)
        .agg(
            when(bool_or(is_known), "changed_habit")
            .otherwise("unknown_name")
            .alias("kind"),
            F.round(-log2(F.min("probability")), 2).alias("surprise"),
            array_join(sort_array(collect_set("trait")), "; ").alias("reasons"),
        )
    )
    return (
        with_effective_event(
            flagged, filter_select_events(grant_events).drop("column_names").distinct()
        )
        .withColumn("had_grant", col("in_force.is_grant").eqNullSafe(True))
        .drop("in_force")
    )


def _name_features(table_name: Column, column_names: Column) -> Column:
    table = empty_if_null(table_name)
    columns = transform(
        column_names,
        lambda name: concat(lit("column "), table, lit("."), empty_if_null(name)),
    )
    return array_prepend(columns, concat(lit("table "), table))


def _request_features(hour_tolerance: int) -> Column:
    hours = (
        concat(
            lit("hour "), pmod(hour("requested_at") + offset, lit(24)).cast("string")
        )
        for offset in range(-hour_tolerance, hour_tolerance + 1)
    )
    names = _name_features(col("table_name"), coalesce("column_names", lit(["*"])))
    return array_union(names, array(*hours))


def _catalog_features(catalog: DataFrame) -> DataFrame:
    names = _name_features(col("table_name"), array("column_name", lit("*")))
    return catalog.select(
        explode(names).alias("trait"), lit(True).alias("is_known")
    ).distinct()


def _daily_observations(requests: DataFrame) -> DataFrame:
    """Return one row per principal, feature and day, with the number of earlier days it occurred.

    As with all windows in this module, a partition has at most one row per day, bounding its size.
    """
    features = array_append(_request_features(_HOUR_TOLERANCE), _ACTIVE)
    history_window = Window.partitionBy("principal_name", "trait").orderBy("day")
    return (
        requests.select("principal_name", explode(features).alias("trait"), "day")
        .distinct()
        .withColumn("n_days", row_number().over(history_window) - 1)
    )


def _with_probability(observations: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(Window.partitionBy("trait").orderBy("day"))
    global_counts = (
        observations.groupBy("trait", "day")
        .count()
        .select("trait", "day", (running_total - col("count")).alias("all_days"))
    )
    is_activity = col("trait") == _ACTIVE
    global_activity = global_counts.filter(is_activity).selectExpr(
        "day", "all_days AS all_active_days"
    )
    activity = observations.filter(is_activity).selectExpr(
        "principal_name", "day", "n_days AS active"
    )
    prior = (col("all_days") + 1) / (col("all_active_days") + 2)
    probability = (col("n_days") + _PRIOR_DAYS * prior) / (col("active") + _PRIOR_DAYS)
    return (
        observations.join(global_counts.join(global_activity, "day"), ["trait", "day"])
        .join(activity, ["principal_name", "day"])
        .select(*_OBSERVATION_KEYS, probability.alias("probability"))
    )
