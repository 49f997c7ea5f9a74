"""Parse CSV content stored in a column.

``from_csv`` parses a single record with a known column count, whereas stored objects contain many
records and are subject to schema drift. The regexes use possessive quantifiers, so they run in
linear time and constant stack space on input of any length. All helpers return SQL strings, so
catalog views can use them too.
"""

from docketlake.functions.text import sql_literal

# A quote is special only at the start of a cell, and a carriage return only before a line feed.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"?+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"

MATCHES_HEADER_WIDTH = "array_size(cells) = array_size(header)"


def csv_records(content: str) -> str:
    """Build SQL that splits CSV into records, including the header and skipping empty lines."""
    return f"regexp_extract_all({content}, r'{_RECORD_PATTERN}', 1)"


def csv_cells(record: str) -> str:
    """Build SQL that splits a record into cells, unquoted but otherwise unchanged.

    Text after a closing quote is preserved.
    """
    quoted_content = rf"""replace(regexp_extract(cell, r'\A"({_QUOTED_CONTENT_PATTERN})', 1), '""', '"')"""
    suffix = rf"regexp_replace(cell, r'\A{_QUOTED_PATTERN}', '')"
    cells = f"regexp_extract_all(',' || {record}, r',({_CELL_PATTERN})', 1)"
    unquoted = f"""transform({cells}, cell -> if(cell LIKE '"%', {quoted_content} || {suffix}, cell))"""
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def csv_rows(relation: str, keep_empty: bool = False) -> str:
    """Build a query that explodes ``content_text`` into records with number, cells and header.

    With ``keep_empty``, a file with no records yields one row in which these columns are null.
    """
    # Both explodes prevent repeated parsing: posexplode_outer avoids the size filter an inner
    # explode would add, and explode(array(...)) stops downstream filters from recomputing cells.
    return f"""
        SELECT *, explode(array({csv_cells("record")})) AS cells
        FROM (
            SELECT * EXCEPT (records), posexplode_outer(records) AS (record_no, record)
            FROM (
                SELECT *, {csv_cells("get(records, 0)")} AS header
                FROM (
                    SELECT * EXCEPT (content_text), {csv_records("content_text")} AS records
                    FROM {relation}
                )
            )
        )
        {"" if keep_empty else "WHERE record IS NOT NULL"}
    """


def get_cell_by_name(name: str) -> str:
    """Build SQL for the ``csv_rows`` cell in the first ``name`` column; null if absent or empty."""
    return (
        f"nullif(get(cells, int(array_position(header, {sql_literal(name)})) - 1), '')"
    )
