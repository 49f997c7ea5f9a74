"""Zone locations and table definitions for a data lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from docketlake import schemas
from docketlake.functions.paths import FILINGS_FOLDER
from docketlake.sources.catalog import Database, Table
from docketlake.sources.csv_table import CsvTable

# landing: records as fetched. raw, curated, refined: the three processing layers for filings.
# quarantine: rejected rows with their reasons. governance: findings, ledgers and access tables.
# control: state needed to resume jobs. results: ad hoc SQL query output.
DATA_ZONES = (
    "landing",
    "raw",
    "curated",
    "refined",
    "quarantine",
    "governance",
    "control",
)
ZONES = (*DATA_ZONES, "results")


@dataclass(frozen=True)
class Lake:
    """Data lake layout. Each zone is a directory under ``root`` unless its path is overridden."""

    root: str
    database_name: str = "docketlake"
    zone_locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.zone_locations) - set(ZONES))
        if unknown:
            raise ValueError(f"Unknown zones {unknown}; the zones are {list(ZONES)}")

    def path(self, zone: str, *parts: str) -> str:
        """Return the path of a zone or one of its subdirectories."""
        location = self.zone_locations.get(zone, f"{self.root.rstrip('/')}/{zone}")
        return "/".join([location.rstrip("/"), *parts])

    @property
    def database(self) -> Database:
        """The catalog namespace of the lake's tables."""
        return Database(self.database_name, self.path("control", "database"))

    @property
    def fetched_csv(self) -> str:
        """Staging path for ingested filings before they are loaded into the raw zone."""
        return self.path("landing", "fetched_filings")

    @property
    def stale_groups(self) -> str:
        """Path where merges record the company-years the next rollup refresh must recompute."""
        return self.path("control", "stale_groups")

    @property
    def merged_versions(self) -> str:
        """Path where merges track each curated row's source version to prevent stale updates."""
        return self.path("control", "merged_versions")

    @property
    def raw(self) -> CsvTable:
        """Raw filing records with unmasked CIKs, stored as CSV partitioned by filing month."""
        location = self.path("raw", FILINGS_FOLDER)
        keys = schemas.RAW_PARTITION_KEYS
        return CsvTable(self.database, FILINGS_FOLDER, location, schemas.RAW, keys)

    @property
    def curated(self) -> Table:
        """Cleaned, masked raw rows plus later upserts, as Parquet partitioned by year and month."""
        keys = schemas.CURATED_PARTITION_KEYS
        return self._table("curated", FILINGS_FOLDER, schemas.CURATED_SCHEMA, keys)

    @property
    def streamed(self) -> Table:
        """Output of the curation stream, partitioned by year, month and micro-batch."""
        keys = (*schemas.CURATED_PARTITION_KEYS, "micro_batch")
        return self._table(
            "curated", "streamed_filings", schemas.STREAMED_CURATED_SCHEMA, keys
        )

    @property
    def by_company_year(self) -> Table:
        """The refined rollup of filings per company and year."""
        return self._table(
            "refined", "filings_by_company_year", schemas.COMPANY_YEAR_ROLLUP_SCHEMA
        )

    @property
    def by_year(self) -> Table:
        """The refined rollup of filings and filers per year."""
        return self._table("refined", "filings_by_year", schemas.YEAR_ROLLUP_SCHEMA)

    @property
    def tables(self) -> dict[str, Table]:
        """The tables available to SQL queries, keyed by name."""
        tables = (
            self.raw,
            self.curated,
            self.streamed,
            self.by_company_year,
            self.by_year,
        )
        return {table.name: table for table in tables}

    def _table(
        self,
        zone: str,
        folder: str,
        schema: StructType,
        partition_keys: tuple[str, ...] = (),
    ) -> Table:
        # Directory names repeat across zones, so table names are prefixed with the zone.
        location = self.path(zone, folder)
        return Table(
            self.database, f"{zone}_{folder}", location, schema, partition_keys
        )
