"""Test environment deployment and pipeline runs, using a fake recipient and stub models."""

import re
import shutil
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from sunward import cli
from sunward.jobs.daily import deploy_and_refresh, run_daily
from sunward.jobs.deployment import LAYERS, Deployment, Environment, trial_environment
from sunward.jobs.dry_run_models import count_options
from sunward.plans.monitoring import run_history
from sunward.queries.expected import build_expected_sql
from sunward.sources.catalog import SchemaChangeError
from sunward.sources.raw import SourceError, Sources
from sunward.sources.schemas import SCHEMAS
from tests.builders import make_arrow_table, make_estimate
from tests.comparison import assert_matches_sql, assert_rows, data_dir, get_query_plan
from tests.messy_tables import write_messy_tables

RECIPIENT = "someone@mail.example"


@pytest.fixture
def sources(spark):
    return Sources(spark, data_dir("sf0.001"))


@pytest.fixture
def prod(tmp_path):
    return Environment("prod", str(tmp_path), project=f"test_{uuid.uuid4().hex}")


@pytest.fixture
def growing_sources(spark, tmp_path_factory):
    """Copy the sample tables into directories so that tests can append files."""
    source_dir = tmp_path_factory.mktemp("sources")
    for name in SCHEMAS:
        (source_dir / f"{name}.parquet").mkdir()
        shutil.copy(
            f"{data_dir('sf0.001')}/{name}.parquet",
            source_dir / f"{name}.parquet/first.parquet",
        )
    return Sources(spark, str(source_dir))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_run_resumes_after_post_merge_failure_and_catalog_loss(
    spark, sources, prod, tmp_path
):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_daily(sources, prod, 7, RECIPIENT, lambda prompt: 1 / 0)
    mtimes_after_merge = get_file_mtimes(tmp_path / "prod/gold/vacation_spots")
    for layer in LAYERS:
        spark.sql(f"DROP DATABASE {prod.database(layer)} CASCADE")

    resumed = run_daily(
        Sources(spark.newSession(), sources.data_dir), prod, 7, RECIPIENT, count_options
    )
    assert resumed.has_views()
    assert (
        mtimes_after_merge
        and get_file_mtimes(tmp_path / "prod/gold/vacation_spots") == mtimes_after_merge
    )
    mtimes_after_resume = get_file_mtimes(tmp_path)
    run_daily(sources, prod, 7, RECIPIENT, count_options)
    assert get_file_mtimes(tmp_path) == mtimes_after_resume
    outbox_df = spark.sql(
        f"SELECT run_id, recipient FROM {prod.database('gold')}.outbox WHERE kind = 'recommendation'"
    )
    assert_rows(outbox_df, [(7, RECIPIENT)])


def test_schema_drift_in_later_source_file_fails_before_any_write(
    growing_sources, prod, tmp_path
):
    drifted_table = make_arrow_table(
        SCHEMAS["emissions"].replace("seats bigint", "seats string"), []
    )
    pq.write_table(
        drifted_table, f"{growing_sources.data_dir}/emissions.parquet/second.parquet"
    )
    drifted_sources = growing_sources.with_tables(
        addresses=growing_sources["addresses"].drop("id_city")
    )
    with pytest.raises(
        SourceError,
        match="addresses lacks column id_city.*emissions has column seats as string",
    ):
        run_daily(drifted_sources, prod, 1, RECIPIENT, count_options)
    assert not any(tmp_path.iterdir())


def test_files_are_ingested_once_and_every_task_attempt_is_logged(spark, sources, prod):
    def count_ingested_files():
        return spark.sql(
            f"SELECT count(*) FROM {prod.database('bronze')}.raw_files"
        ).first()[0]

    Deployment(spark, prod).configure(sources)
    assert count_ingested_files() == 4
    with pytest.raises(SourceError):
        run_daily(
            sources.with_tables(poi=sources["poi"].drop("poi_id")),
            prod,
            1,
            RECIPIENT,
            count_options,
        )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_daily(sources, prod, 1, RECIPIENT, lambda prompt: 1 / 0)
    assert count_ingested_files() == 4
    for run_id in (1, 2):
        run_daily(sources, prod, run_id, RECIPIENT, count_options)
    assert count_ingested_files() == 4

    history = (
        run_history(spark.table(f"{prod.database('gold')}.run_log"))
        .orderBy("run_id")
        .collect()
    )
    assert [
        (run.run_id, run.name, run.state, run.predecessor_run_id) for run in history
    ] == [
        (1, "vacation_spots_update", "FAILED", None),
        (2, "vacation_spots_update", "SUCCEEDED", None),
        (3, "email_notification", "FAILED", 2),
        (4, "email_notification", "SUCCEEDED", 2),
        (5, "vacation_spots_update", "SUCCEEDED", None),
        (6, "email_notification", "SUCCEEDED", 5),
    ]
    assert (
        "poi lacks column poi_id" in history[0].error_message
        and "ZeroDivisionError" in history[2].error_message
    )
    assert all(run.started_time < run.completed_time for run in history)


def test_all_views_are_readable_from_another_session(spark, prod, tmp_path_factory):
    messy_sources = Sources(
        spark, write_messy_tables(tmp_path_factory.mktemp("messy"), seed=3)
    )
    deployment = Deployment(spark, prod)
    deployment.configure(messy_sources)
    deployment.publish_silver(messy_sources)
    reader_session = spark.newSession()
    for view, name in prod.views.items():
        assert_matches_sql(
            reader_session.sql(f"SELECT * FROM {name}"),
            build_expected_sql(view),
            messy_sources.data_dir,
        )
    scans = re.findall(
        r"FileScan.*(?:emissions|status)\.parquet.*",
        get_query_plan(deployment.view("flights_from_home")),
    )
    assert len(scans) == 2 and all(
        re.search(r"departure\w+#\d+ = (Reused)?Subquery", scan) for scan in scans
    )


def test_views_reflect_new_files_and_replaced_views_without_republishing(
    spark, growing_sources, prod
):
    deployment = Deployment(spark, prod)
    deployment.configure(growing_sources)
    deployment.publish_silver(growing_sources, list(prod.views)[:3])
    reader_session = spark.newSession()
    routes = reader_session.table(prod.views["flight_emissions"]).collect()

    new_route = make_arrow_table(
        SCHEMAS["emissions"], [make_estimate(0, 12.0, 100, ("NEW", "TOO"))]
    )
    pq.write_table(
        new_route, f"{growing_sources.data_dir}/emissions.parquet/second.parquet"
    )
    assert_rows(
        reader_session.table(prod.views["flight_emissions"]),
        [*routes, ("NEW", "TOO", 120.0)],
    )

    constant_co2_sql = (
        "SELECT DISTINCT departure_airport, arrival_airport, 1.5D AS co2 FROM {}"
    )
    deployment.publish_view(
        "flight_emissions",
        constant_co2_sql.format(growing_sources.sql_name("emissions")),
    )
    assert_rows(
        reader_session.table(prod.views["flights_from_home"])
        .select("co2_emissions_kg_per_person")
        .distinct(),
        [(1.5,)],
    )


def test_views_accept_catalog_sources_and_reject_dataframe_sources(
    spark, sources, prod
):
    deployment = Deployment(spark, prod)
    vendor_table = f"{prod.database('bronze')}.vendor_emissions"
    spark.sql(
        f"CREATE VIEW {vendor_table} AS SELECT * FROM {sources.sql_name('emissions')} WHERE false"
    )
    deployment.publish_silver(
        sources.with_catalog_tables(emissions=vendor_table), ["flight_emissions"]
    )
    assert_rows(deployment.view("flight_emissions"), [])
    with pytest.raises(SourceError, match="with_catalog_tables"):
        deployment.publish_silver(sources.with_tables(emissions=sources["emissions"]))


def test_failed_run_can_be_retried_after_fixing_config(sources, prod, tmp_path):
    staged_sources = replace(sources, stage_dir=str(tmp_path / "stage"))
    files = dict(sources["stage_files"].collect())
    (tmp_path / "stage/main").mkdir(parents=True)
    (tmp_path / "stage/main/airport_list.json").write_text(
        files["main/airport_list.json"], encoding="utf-8"
    )
    with pytest.raises(SourceError, match="lacks main/home.json"):
        deploy_and_refresh(staged_sources, prod, 1)
    (tmp_path / "stage/main/home.json").write_text(
        files["main/home.json"] * 2, encoding="utf-8"
    )
    with pytest.raises(Exception, match="exactly one JSON object"):
        deploy_and_refresh(staged_sources, prod, 1)
    (tmp_path / "stage/main/home.json").write_text(
        files["main/home.json"], encoding="utf-8"
    )
    spots_df = deploy_and_refresh(staged_sources, prod, 1).vacation_spots.read()
    assert_matches_sql(
        spots_df,
        build_expected_sql("vacation_spots_with_attractions"),
        sources.data_dir,
    )


def test_deployment_rejects_databases_owned_by_another_environment(
    spark, prod, tmp_path
):
    Deployment(spark, replace(prod, root=str(tmp_path / "100% first")))
    with pytest.raises(ValueError, match="already exists"):
        Deployment(spark, replace(prod, root=str(tmp_path / "second")))


def test_release_is_isolated_in_dev_until_promoted(spark, sources, prod, tmp_path):
    first_release = replace(prod, with_attractions=False)
    prod_deployment = deploy_and_refresh(sources, first_release, 1)
    gold_table = prod_deployment.vacation_spots.name
    initial_mtimes = get_file_mtimes(tmp_path / "prod")

    dev_deployment = deploy_and_refresh(
        sources, replace(prod, name="dev", retention_days=0, branch="dev"), 1
    )
    assert get_file_mtimes(tmp_path / "prod") == initial_mtimes
    assert (
        prod_deployment.recorded_retention_days(),
        dev_deployment.recorded_retention_days(),
    ) == (1, 0)
    assert not spark.catalog.tableExists(prod.views["attractions"])
    assert (
        dev_deployment.view("flights_from_home").first()[0]
        != prod_deployment.view("flights_from_home").first()[0]
    )
    assert_matches_sql(
        spark.table(gold_table), build_expected_sql("vacation_spots"), sources.data_dir
    )

    deploy_and_refresh(sources, prod, 2)
    assert_matches_sql(
        spark.table(gold_table),
        build_expected_sql("vacation_spots_upgrade"),
        sources.data_dir,
    )
    mtimes_after_promotion = get_file_mtimes(tmp_path / "prod")
    with pytest.raises(SchemaChangeError):
        deploy_and_refresh(sources, first_release, 3)
    assert get_file_mtimes(tmp_path / "prod") == mtimes_after_promotion


def test_trial_environment_cleans_up_catalog(spark):
    with trial_environment(spark, "prod") as trial_env:
        trial_env.declare_database(spark, "silver")
        spark.sql(f"CREATE VIEW {trial_env.views['attractions']} AS SELECT 1 AS one")
    assert not spark.catalog.databaseExists(trial_env.database("silver"))
    assert not spark.catalog.tableExists(trial_env.views["attractions"])


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_cli_lists_queries_and_writes_results(spark, command, tmp_path):
    assert "flight_emissions" in command("list")
    command(
        "query",
        "flight_emissions",
        "--data",
        data_dir("sf0.001"),
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        build_expected_sql("flight_emissions"),
        data_dir("sf0.001"),
    )


def test_cli_runs_without_model(command, prod):
    output = command(
        "run",
        "--data",
        data_dir("sf0.001"),
        "--root",
        prod.root,
        "--project",
        prod.project,
        "--recipient",
        RECIPIENT,
    )
    assert f"To: {RECIPIENT}" in output and "LLM function inaccessible" in output
    assert command("history", "--root", prod.root).count("SUCCEEDED") == 2
    assert "SUCCEEDED" not in command(
        "history", "--root", prod.root, "--as-of", "2999-01-01"
    )


def test_cli_as_of_defaults_to_current_time(command):
    query_args = ("query", "run_history", "--data", data_dir("sf0.001"))
    assert "vacation_spots_update" not in command(*query_args)
    assert "vacation_spots_update" in command(
        *query_args, "--as-of", "2025-06-30T00:00"
    )
