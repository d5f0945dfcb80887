"""End-to-end deployments, each run in an isolated temporary project."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sunward.functions.logic import holds
from sunward.jobs import dry_run_models
from sunward.jobs.daily import deploy_and_refresh, run_daily
from sunward.jobs.deployment import Deployment, trial_environment
from sunward.operators.completion import TextModel
from sunward.plans.datasets import Datasets
from sunward.plans.shortlist import WITH_ATTRACTIONS
from sunward.queries.defaults import RECIPIENT
from sunward.sources.raw import Sources
from sunward.sources.scratch import materialize


def daily_run(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = dry_run_models.count_options,
    recipient: str = RECIPIENT,
) -> DataFrame:
    """Restart a daily run that stopped after its merge, and return the gold rows with the notification message."""
    sources = Sources(spark, data_dir)
    with trial_environment(spark, "prod") as prod:
        deploy_and_refresh(sources, prod, run_id=1)
        deployment = run_daily(
            sources, prod, run_id=1, recipient=recipient, model=model
        )
        message_df = (
            deployment.outbox.read()
            .where(col("kind") == "recommendation")
            .select("body")
        )
        return deployment.vacation_spots.read().select(
            "*",
            holds(WITH_ATTRACTIONS.are_met()).alias("offered"),
            message_df.scalar().alias("message"),
        )


def environment_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy prod without attractions, then dev with them, and return the union of their gold tables."""
    sources = Sources(spark, data_dir).staged()

    def read_gold_with_metadata(deployment: Deployment) -> DataFrame:
        return spark.table(deployment.vacation_spots.name).select(
            lit(deployment.environment.name).alias("environment"),
            lit(deployment.recorded_retention_days()).alias("retention_days"),
            "*",
        )

    with trial_environment(spark, "prod") as base_env:
        prod = deploy_and_refresh(
            sources,
            replace(base_env, retention_days=1, with_attractions=False),
            run_id=1,
        )
        dev = deploy_and_refresh(
            sources,
            replace(base_env, name="dev", retention_days=0, with_attractions=True),
            run_id=1,
        )
        return read_gold_with_metadata(prod).unionByName(
            read_gold_with_metadata(dev), allowMissingColumns=True
        )


def silver_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and then replace the eight silver views, and query their columns and row counts in SQL."""
    sources = Sources(spark, data_dir)

    def describe_view(view: str, qualified_name: str) -> DataFrame:
        params = {
            "view": view,
            "columns": ",".join(spark.table(qualified_name).columns),
        }
        query = f"SELECT :view AS view_name, :columns AS column_names, count(*) AS n_rows FROM {qualified_name}"
        return spark.sql(query, params)

    with trial_environment(spark, "prod") as prod:
        deployment = Deployment(spark, prod)
        deployment.configure(sources)
        for _ in range(2):
            deployment.publish_silver(sources)
        return reduce(
            DataFrame.union,
            [
                describe_view(view, qualified_name)
                for view, qualified_name in prod.views.items()
            ],
        )


def udf_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per city from a SQL view, before and after its lookup UDF switches to the dev airport list."""
    sources = Sources(spark, data_dir)
    count_dfs = []
    with trial_environment(spark, "prod") as prod:
        deployment = Deployment(spark, prod)
        silver_db = prod.database("silver")
        status_table = sources.sql_name("flight_status")
        for branch in ("main", "dev"):
            deployment.airport_lookup.replace(Datasets(sources, branch).airport_lookup)
            city_udf_name = deployment.publish_city_function()
            spark.sql(f"""
                CREATE VIEW IF NOT EXISTS {silver_db}.arrivals AS
                SELECT {city_udf_name}(code) AS arrival_city, n_rows
                FROM (SELECT arrival_iata_airport_code AS code, count(*) AS n_rows FROM {status_table} GROUP BY code)
                """)
            city_counts_df = (
                spark.table(f"{silver_db}.arrivals")
                .groupBy("arrival_city")
                .agg(F.sum("n_rows").alias("n_rows"))
            )
            count_dfs.append(
                materialize(city_counts_df).select(lit(branch).alias("version"), "*")
            )
    return reduce(DataFrame.union, count_dfs)
