"""Ad-hoc SQL with column-level access control.

Each principal gets a session in which granted table names resolve to views of the visible
columns, so the same SQL works for every principal and hidden columns do not resolve. This only
restricts SQL queries. It is not a security boundary for code with direct access to the files.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketlake.lake import DATA_ZONES, Lake
from docketlake.operators.grants import AccessDenied, Grant, get_principal_grants
from docketlake.session import isolated_session
from docketlake.sources import storage
from docketlake.sources.csv_files import write_csv

# Spark's name resolution errors. Hidden names must be indistinguishable from unknown ones.
_UNRESOLVED_ERROR_CLASSES = (
    "UNRESOLVED_COLUMN",
    "UNRESOLVED_USING_COLUMN_FOR_JOIN",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNSUPPORTED_DATASOURCE_FOR_DIRECT_QUERY",
)
# Logical plan nodes that neither read stored data nor run code. All others are rejected, such as
# TRANSFORM, which would run a shell command on the executors.
_ALLOWED_PLAN_NODES = frozenset("""
    Aggregate CTERelationDef CTERelationRef Distinct Except Expand Filter Generate GlobalLimit
    Intersect Join LateralJoin LocalLimit LocalRelation Offset OneRowRelation PipeOperator Project
    Range RebalancePartitions Repartition RepartitionByExpression ResolvedHint ResolvedInlineTable
    Sample Sort SubqueryAlias Union UnionLoop UnionLoopRef Window WithCTE
    """.split())
# Functions that would let a SQL query run arbitrary code.
_UNSAFE_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


class InvalidResultLocationError(ValueError):
    """Raised when a result location overlaps one of the lake's data zones."""


@dataclass(frozen=True)
class SavedResult:
    """Column and row counts of a query result saved as CSV with a header."""

    n_columns: int
    n_rows: int


class RoleSession:
    """An isolated SQL session that exposes only the granted tables and columns."""

    def __init__(
        self, spark: SparkSession, lake: Lake, grants: Sequence[Grant]
    ) -> None:
        self._lake = lake
        self._session = isolated_session(spark)
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        for function_name in _UNSAFE_FUNCTIONS:
            self._session._jsparkSession.sessionState().catalog().dropTempFunction(
                function_name, True
            )
        self._views = set()
        for grant in grants:
            table = lake.tables[grant.table_name]
            visible_columns = grant.visible_columns(
                table.schema.names, table.partition_keys
            )
            if visible_columns and table.exists(spark):
                view = grant.view(table.read(self._session), table.partition_keys)
                view.createTempView(table.name)
                self._views.add(table.name)

    @classmethod
    def of_principal(
        cls, lake: Lake, grant_events: DataFrame, principal: str
    ) -> "RoleSession":
        """Create a session from the principal's currently active grants in the event log."""
        grants = get_principal_grants(grant_events, principal, list(lake.tables))
        return cls(grant_events.sparkSession, lake, grants)

    def sql(self, statement: str) -> DataFrame:
        """Resolve a query, or raise ``AccessDenied`` if it uses anything not granted."""
        if not self._views:
            raise AccessDenied("The grants show no column of any table")
        try:
            # Spark executes commands eagerly. Wrap the statement in parentheses so only queries parse.
            result = self._session.sql(f"({self._unqualified(statement)}\n)")
        except AnalysisException as error:
            if (error.getCondition() or "").startswith(_UNRESOLVED_ERROR_CLASSES):
                raise AccessDenied(str(error).partition(";")[0]) from None
            raise
        self._check(result._jdf.queryExecution().analyzed())
        return result

    def save(self, statement: str, location: str) -> SavedResult:
        """Write a query's result as CSV with a header to a new directory outside the data zones."""
        for zone in DATA_ZONES:
            if storage.locations_overlap(
                self._session, location, self._lake.path(zone)
            ):
                raise InvalidResultLocationError(
                    f"{location} lies in or above the {zone} zone"
                )
        result = self.sql(statement)
        return SavedResult(
            len(result.columns), write_csv(result, location, mode="errorifexists")
        )

    def _unqualified(self, statement: str) -> str:
        """Strip database qualifiers so table names resolve to the temp views, and drop semicolons."""
        database = re.escape(self._lake.database_name)
        qualifier = rf"(?<![\w.`])(?:{database}|`{database}`)\s*\.\s*"
        pattern = re.compile(
            f"({_STRING_OR_COMMENT_PATTERN})|{qualifier}|;", re.IGNORECASE | re.DOTALL
        )
        return pattern.sub(r"\1", statement)

    def _check(self, plan: Any) -> None:
        """Validate that the plan and its subqueries use only allowed nodes and granted views."""
        node_name = plan.nodeName()
        if node_name == "View" and plan.isTempView():
            if plan.desc().identifier().unquotedString() in self._views:
                return
        if node_name not in _ALLOWED_PLAN_NODES:
            raise AccessDenied("The query does more than read the granted tables")
        for subplans in (plan.children(), plan.subqueries()):
            for index in range(subplans.size()):
                self._check(subplans.apply(index))


def run_sql(
    statement: str, principal: str, location: str, grant_events: DataFrame, lake: Lake
) -> SavedResult:
    """Run one query as a principal and save its result."""
    return RoleSession.of_principal(lake, grant_events, principal).save(
        statement, location
    )
