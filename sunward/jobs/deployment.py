"""Deployment of an environment's databases, tables and views."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sunward.jobs import bronze, gold
from sunward.jobs.notification import OUTBOX_SCHEMA
from sunward.jobs.run_log import RunLog
from sunward.jobs.silver_views import CITY_FUNCTION, VIEWS, render_view_query
from sunward.plans import destinations
from sunward.plans.datasets import MAJOR_US_CITIES, Datasets, CityScope
from sunward.sources import catalog
from sunward.sources.documents import AIRPORT_LIST_FILE, HOME_FILE
from sunward.sources.filesystem import FileSystem
from sunward.sources.raw import SourceError, Sources
from sunward.sources.schemas import ATTRACTION_TABLES, EXTERNAL_SCHEMAS, SCHEMAS
from sunward.sources.scratch import new_scratch_path
from sunward.sources.tables import AppendTable, VersionedTable

LAYERS = ("bronze", "silver", "gold")
_LOOKUP_SCHEMA = "iata string, city string"


@dataclass(frozen=True)
class Environment:
    """Configuration for a deployment. Environments share only the raw sources.

    Data is stored under `<root>/<name>`, and databases are named `<project>_<name>_<layer>`. `branch` is
    the staging subdirectory that contains the configuration files.
    """

    name: str
    root: str
    project: str = "sunward"
    retention_days: int = 1
    with_attractions: bool = True
    branch: str = "main"
    scope: CityScope = MAJOR_US_CITIES

    def database(self, layer: str) -> str:
        return catalog.identifier(f"{self.project}_{self.name}_{layer}")

    def folder(self, layer: str) -> str:
        return f"{self.root}/{self.name}/{layer}"

    def database_location(self, layer: str) -> str:
        """Return a location separate from the layer's tables, so dropping the database cannot delete their files."""
        return f"{self.folder(layer)}.db"

    def declare_database(self, spark: SparkSession, layer: str) -> None:
        catalog.declare_database(
            spark, self.database(layer), self.database_location(layer)
        )

    def table(self, layer: str, table: str) -> dict[str, str]:
        """Return a table's storage `path` and catalog `name`."""
        return {
            "path": f"{self.folder(layer)}/{table}",
            "name": f"{self.database(layer)}.{table}",
        }

    def is_deployed(self, spark: SparkSession) -> bool:
        return FileSystem(spark, self.root).exists(self.folder("gold"))

    @property
    def sources(self) -> list[str]:
        """The raw tables that this environment reads."""
        return [
            name
            for name in EXTERNAL_SCHEMAS
            if self.with_attractions or name not in ATTRACTION_TABLES
        ]

    @property
    def views(self) -> dict[str, str]:
        """A mapping from each enabled silver view to its qualified catalog name."""
        enabled_views = [
            view for view in VIEWS if view != "attractions" or self.with_attractions
        ]
        return {view: f"{self.database('silver')}.{view}" for view in enabled_views}


@contextmanager
def trial_environment(spark: SparkSession, name: str) -> Iterator[Environment]:
    """Yield a temporary environment with its own project and scratch directory. Its databases are dropped on exit.

    Table files are kept until the process exits, so DataFrames read from them remain usable.
    """
    project = f"trial_{uuid.uuid4().hex}"
    try:
        yield Environment(name, new_scratch_path(spark, "trial"), project)
    finally:
        for (database,) in spark.sql(f"SHOW DATABASES LIKE '{project}_*'").collect():
            spark.sql(f"DROP DATABASE {database} CASCADE")


def open_gold_table(spark: SparkSession, environment: Environment) -> VersionedTable:
    """Create or open only the environment's gold database and its vacation spots table."""
    environment.declare_database(spark, "gold")
    return gold.declare_gold(
        spark,
        with_attractions=environment.with_attractions,
        retention_days=environment.retention_days,
        **environment.table("gold", "vacation_spots"),
    )


class Deployment:
    """An environment's catalog objects. The constructor creates or opens its databases and tables."""

    def __init__(self, spark: SparkSession, environment: Environment):
        self.spark = spark
        self.environment = environment
        self.vacation_spots = open_gold_table(spark, environment)
        for layer in ("bronze", "silver"):
            environment.declare_database(spark, layer)
        table_kwargs = environment.table
        self.raw_files = AppendTable(
            spark, schema=bronze.BRONZE_SCHEMA, **table_kwargs("bronze", "raw_files")
        )
        self.home = VersionedTable(
            spark, schema="airport string", **table_kwargs("silver", "home")
        )
        self.airport_lookup = VersionedTable(
            spark, schema=_LOOKUP_SCHEMA, **table_kwargs("silver", "airport_lookup")
        )
        self.outbox = AppendTable(
            spark, schema=OUTBOX_SCHEMA, **table_kwargs("gold", "outbox")
        )
        log_table = AppendTable(
            spark, schema=SCHEMAS["run_log"], **table_kwargs("gold", "run_log")
        )
        self.run_log = RunLog(
            log_table, zlib.crc32(log_table.name.encode()), environment.name
        )

    def configure(self, sources: Sources) -> None:
        """Ingest changed staged files into bronze, then rebuild the home and airport lookup tables from bronze."""
        stage_dir = sources.staged().stage_dir
        branch = self.environment.branch
        for file in (HOME_FILE, AIRPORT_LIST_FILE):
            if not FileSystem(self.spark, stage_dir).exists(
                f"{stage_dir}/{branch}/{file}"
            ):
                raise SourceError(f"The stage lacks {branch}/{file}.")
        bronze.ingest_files(self.raw_files, stage_dir)
        bronze_sources = replace(sources, stage_dir=None).with_tables(
            stage_files=bronze.read_latest_texts(self.raw_files)
        )
        datasets = Datasets(bronze_sources, branch)
        self.home.replace(datasets.home)
        self.airport_lookup.replace(datasets.airport_lookup)

    def publish_city_function(self) -> str:
        """Create or replace the SQL function backed by the airport lookup table, and return its name."""
        function_name = f"{self.environment.database('silver')}.{CITY_FUNCTION}"
        catalog.register_lookup_function(
            self.spark, function_name, self.airport_lookup.name, "iata", "city"
        )
        return function_name

    def publish_silver(
        self, sources: Sources, views: Iterable[str] | None = None
    ) -> None:
        """Create or replace the city function, then the given views (default: all, in dependency order)."""
        environment = self.environment
        silver_db = self.environment.database("silver")
        self.publish_city_function()
        for view in environment.views if views is None else views:
            self.publish_view(
                view,
                render_view_query(view, silver_db, sources.sql_name, environment.scope),
            )

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a silver view with its declared columns. Dependent views see the change immediately."""
        catalog.publish_view(
            self.spark, self.environment.views[view], VIEWS[view].columns, query
        )

    def has_views(self) -> bool:
        """Return whether all silver views exist in the catalog."""
        return all(map(self.spark.catalog.tableExists, self.environment.views.values()))

    def view(self, view: str) -> DataFrame:
        """Read a published silver view."""
        return self.spark.table(self.environment.views[view])

    def refresh(self, label: str | None = None) -> bool:
        """Merge spots from the published views into gold. Return False if `label` was already committed."""
        spots = destinations.harmonized_spots(
            self.view("flights_from_home"),
            self.view("weather_joined_with_major_cities"),
        )
        if self.environment.with_attractions:
            spots = destinations.with_attractions(spots, self.view("attractions"))
        return gold.refresh(self.vacation_spots, spots, label)

    def recorded_retention_days(self) -> int:
        """Return the retention period from the gold table's catalog properties."""
        return int(
            catalog.get_table_properties(self.spark, self.vacation_spots.name)[
                gold.RETENTION_PROPERTY
            ]
        )
