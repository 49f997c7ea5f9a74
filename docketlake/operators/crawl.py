"""Parse the raw zone's CSV objects and infer their schema, allowing for drift between files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    arrays_overlap,
    arrays_zip,
    avg,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    year,
    zeroifnull,
)

from docketlake.functions import csv_text
from docketlake.functions.dates import lenient_date, strict_date
from docketlake.functions.paths import is_raw_data_file, extract_raw_partition_keys
from docketlake.functions.text import fully_matches, null_if_empty
from docketlake.operators.curate import drop_reason
from docketlake.operators.joins import lookup_join
from docketlake.operators.objects import (
    filter_by_zone,
    get_live_versions,
    transform_selected_versions,
)
from docketlake.operators.quality import reconciliation_status
from docketlake.schemas import FILING_COLUMNS, RAW_PARTITION_KEYS
from docketlake.sizing import repartition_small_text_table

# A column's inferred type is the first that matches all its non-empty cells, or else 'string'.
TYPE_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    "boolean": "true|false",
}
_FILE_KEYS = ("version_id", "object_path")
_COLUMN_KEYS = ["column_name", "is_partition_key"]


def map_raw_data_files(
    objects: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the live CSV files in raw partitions, with partition keys added."""
    path = col("object_path")
    versions = filter_by_zone(objects, "raw").filter(is_raw_data_file(path))
    versions_with_keys = versions.withColumns(extract_raw_partition_keys(path))
    return transform_selected_versions(
        versions_with_keys, get_live_versions(versions), transform
    )


def csv_rows(
    files: DataFrame, spread: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Return one row per CSV record, with its ``cells`` and the file's ``header`` (record 0).

    If ``spread`` is false, repartitioning is skipped and records stay in the task that read the
    file. If ``keep_empty`` is true, an empty file produces one row with a null record.
    """
    texts = repartition_small_text_table(files) if spread else files
    return files.sparkSession.sql(csv_text.csv_rows("{texts}", keep_empty), texts=texts)


def parse_records(rows: DataFrame) -> DataFrame:
    """Parse data records from ``csv_rows`` into the seven filing columns, matched by header name.

    If a record's cell count differs from its header's, those columns are null and the record is
    stored in ``malformed``.
    """
    is_valid = expr(csv_text.MATCHES_HEADER_WIDTH)
    cells = (
        when(is_valid, expr(csv_text.get_cell_by_name(name))).alias(name)
        for name in FILING_COLUMNS
    )
    malformed = struct(
        array_size("header").alias("expected_cells"),
        array_size("cells").alias("found_cells"),
        "record",
    )
    return rows.filter(col("record_no") > 0).select(
        *_FILE_KEYS,
        "record_no",
        *cells,
        *RAW_PARTITION_KEYS,
        when(~is_valid, malformed).alias("malformed"),
    )


def well_formed_records(records: DataFrame) -> DataFrame:
    """Filter ``parse_records`` output to records whose cell count matches the header."""
    return records.filter(isnull("malformed")).drop("object_path", "malformed")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records from ``parse_records``, with their file and record number."""
    return records.filter(isnotnull("malformed")).select(
        *_FILE_KEYS, "record_no", "malformed.*"
    )


def filing_records(rows: DataFrame) -> DataFrame:
    """Parse ``csv_rows`` output into the seven filing columns, dropping malformed records."""
    return well_formed_records(parse_records(rows))


def extract_named_cells(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Join ``columns`` to the ``text`` of each non-empty cell on ``column_name``.

    Only well-formed ``csv_rows`` and the first occurrence of a duplicate header name are used.
    The output is in long format, so it supports any number of column names.
    """
    records = rows.filter((col("record_no") > 0) & expr(csv_text.MATCHES_HEADER_WIDTH))
    cells = (
        records.withColumn(
            "has_repeats", size(array_distinct("header")) < size("header")
        )
        .select("*", posexplode("header").alias("at", "column_name"))
        .filter("NOT has_repeats OR array_position(header, column_name) = at + 1")
        .select(
            "version_id", "record_no", "column_name", get("cells", "at").alias("text")
        )
        .filter(col("text") != "")
    )
    matched = lookup_join(
        cells, columns, ["column_name"], ["version_id", "record_no"], "inner"
    )
    return matched.select(*columns.columns, "text")


def find_mispartitioned_records(records: DataFrame) -> DataFrame:
    """Find ``filing_records`` whose filing date does not match their monthly partition.

    Reloading the correct partition would duplicate them; reloading the current one would lose them.
    """
    date = col("filing_date")
    return (
        records.withColumn("filing_date", lenient_date(date))
        .filter(~date.cast("string").startswith(concat_ws("-", *RAW_PARTITION_KEYS)))
        .select(
            "version_id", "record_no", "accession_number", date, *RAW_PARTITION_KEYS
        )
    )


def month_tallies(records: DataFrame, curated: DataFrame) -> DataFrame:
    """Reconcile monthly raw ``filing_records`` counts, by curation outcome, with curated counts.

    A month's expected count is the number of records dated in it that pass curation, from any raw
    partition. Rejected and mispartitioned records are therefore accounted for, while missing or
    duplicated files cause a mismatch.
    """
    source_month = array(*(col(key).try_cast("int") for key in RAW_PARTITION_KEYS))
    date = strict_date(col("filing_date"))
    target_month = when(drop_reason().isNull(), array(year(date), F.month(date)))
    raw_counts = records.groupBy(
        source_month.alias("folder"), target_month.alias("target")
    ).count()

    row_count = col("count")
    is_mispartitioned = col("folder") != col("target")
    measures = {
        "raw_rows": ("folder", row_count),
        "n_rejected": ("folder", when(isnull("target"), row_count)),
        "n_misfiled": ("folder", when(is_mispartitioned, row_count)),
        "n_from_elsewhere": ("target", when(is_mispartitioned, row_count)),
    }
    measure_structs = (
        struct(
            col(month).alias("key"), lit(measure).alias("measure"), count.alias("count")
        )
        for measure, (month, count) in measures.items()
    )
    curated_counts = curated.groupBy(
        array("year", "month"), lit("curated_rows")
    ).count()
    expected_count = expr("raw_rows - n_rejected - n_misfiled + n_from_elsewhere")
    return (
        raw_counts.select(inline(array(*measure_structs)))
        .filter(row_count > 0)
        .union(curated_counts)
        .groupBy(col("key")[0].alias("year"), col("key")[1].alias("month"))
        .pivot("measure", [*measures, "curated_rows"])
        .sum("count")
        .fillna(0, [*measures, "curated_rows"])
        .withColumn(
            "status", reconciliation_status(expected_count, col("curated_rows"))
        )
    )


def file_columns(files: DataFrame) -> DataFrame:
    """Profile each file's columns: their ``position`` and, per type, whether all values match.

    ``is_header`` is false if the first line looks like data: it has no filing column name and
    contains a number or date. Every file, even an empty one, also gets a row with a null name.
    """
    is_first = col("record_no") == 0
    value = when(~is_first, null_if_empty(col("cell.cells")))
    type_checks = (
        bool_and(fully_matches(value, p)).alias(name)
        for name, p in TYPE_PATTERNS.items()
    )
    has_filing_column = arrays_overlap("header", lit(list(FILING_COLUMNS)))
    has_number_or_date = exists(
        "header", lambda name: fully_matches(name, "-?[0-9][0-9./-]*")
    )
    cells = when(expr(csv_text.MATCHES_HEADER_WIDTH), arrays_zip("header", "cells"))
    cell = posexplode_outer(
        when(is_first, array_append(cells, lit(None))).otherwise(cells)
    )
    group_keys = (*_FILE_KEYS, *RAW_PARTITION_KEYS)
    return (
        csv_rows(files, keep_empty=True)
        .withColumn(
            "is_header", when(is_first, has_filing_column | ~has_number_or_date)
        )
        .select(*group_keys, "record_no", "is_header", cell.alias("position", "cell"))
        .groupBy(*group_keys, col("cell.header").alias("column_name"))
        .agg(
            F.min("position").alias("position"),
            bool_and("is_header").alias("is_header"),
            *type_checks,
        )
    )


def infer_columns(file_schemas: DataFrame) -> DataFrame:
    """Return each column in ``file_columns`` and each partition key, with type and file count."""
    partition_keys = file_schemas.agg(
        count_if(isnull("column_name")).alias("n_objects")
    ).select(
        explode(lit(list(RAW_PARTITION_KEYS))).alias("column_name"),
        lit(True).alias("is_partition_key"),
        lit("string").alias("data_type"),
        "n_objects",
    )
    return (
        _infer_data_columns(file_schemas).drop("position").unionByName(partition_keys)
    )


def table_columns(file_schemas: DataFrame, max_columns: int) -> DataFrame:
    """Return the most common columns in valid headers, with types, ordered by average position."""
    columns = _infer_data_columns(file_schemas.filter("is_header"))
    most_common = columns.orderBy(desc("n_objects"), "column_name").limit(max_columns)
    return most_common.orderBy("position", "column_name").select(
        *_COLUMN_KEYS, "data_type"
    )


def misfit_files(
    file_schemas: DataFrame, registered_columns: Sequence[str]
) -> DataFrame:
    """Find files with no header or with columns outside ``registered_columns``, with the reason."""
    reason = when(col("is_header"), "Columns beyond the table's width").otherwise(
        "No header"
    )
    matches_schema = col("is_header") & col("column_name").isin(
        list(registered_columns)
    )
    mismatches = file_schemas.filter(isnotnull("column_name") & ~matches_schema)
    return mismatches.select(*_FILE_KEYS, reason.alias("reason")).distinct()


def _infer_data_columns(file_schemas: DataFrame) -> DataFrame:
    matching_types = (
        when(bool_and(data_type), data_type) for data_type in TYPE_PATTERNS
    )
    return (
        file_schemas.filter(isnotnull("column_name"))
        .groupBy("column_name")
        .agg(
            lit(False).alias("is_partition_key"),
            coalesce(*matching_types, lit("string")).alias("data_type"),
            F.count("*").alias("n_objects"),
            avg("position").alias("position"),
        )
    )


def detect_schema_changes(
    inferred_columns: DataFrame, catalog: DataFrame, table_name: str
) -> DataFrame:
    """Compare ``inferred_columns`` with the table's schema in the catalog.

    A column no longer present in the files is reported as 'missing' but keeps its type, since
    existing data and queries may still depend on it.
    """
    registered_columns = (
        catalog.filter(col("table_name") == table_name)
        .groupBy(_COLUMN_KEYS)
        .agg(min_by("data_type", "column_id").alias("old_type"))
    )
    old_type = col("old_type")
    inferred_type = col("data_type")
    change_kind = (
        when(old_type.isNull(), "added")
        .when(inferred_type.isNull(), "missing")
        .when(old_type != inferred_type, "retyped")
        .otherwise("unchanged")
    )
    return registered_columns.join(inferred_columns, _COLUMN_KEYS, "full").select(
        *_COLUMN_KEYS,
        change_kind.alias("change_kind"),
        old_type,
        inferred_type.alias("found_type"),
        coalesce(inferred_type, old_type).alias("new_type"),
    )


def apply_schema_changes(
    catalog: DataFrame, changes: DataFrame, table_name: str
) -> DataFrame:
    """Apply ``detect_schema_changes`` output to the catalog, appending new columns in name order."""
    changes = changes.withColumn("table_name", lit(table_name))
    updated = catalog.join(changes, ["table_name", *_COLUMN_KEYS], "left").withColumn(
        "data_type", coalesce("new_type", "data_type")
    )
    max_id = catalog.agg(F.max("column_id")).scalar()
    max_ordinal = (
        catalog.filter(col("table_name") == table_name)
        .agg(F.max("column_ord"))
        .scalar()
    )
    row_number = F.row_number().over(
        Window.partitionBy("change_kind").orderBy(*_COLUMN_KEYS)
    )
    added = (
        changes.withColumn("number", row_number)
        .filter(col("change_kind") == "added")
        .withColumns(
            {
                "column_id": zeroifnull(max_id) + col("number"),
                "column_ord": zeroifnull(max_ordinal) + col("number"),
                "data_type": col("new_type"),
            }
        )
    )
    return updated.select(catalog.columns).unionByName(added.select(catalog.columns))
