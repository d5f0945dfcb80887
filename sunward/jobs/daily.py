"""Daily job: refresh the gold table from raw sources and staged files, then write a recommendation.

The merge and the messages are keyed by run id, and both tasks log their attempts. A rerun, in the same session or
a new one, therefore skips completed work and resumes the rest. Until the merge succeeds, a rerun also ingests
changed staged files, so a run that failed on a bad file can be retried once the file is fixed.
"""

from __future__ import annotations

from sunward.jobs.deployment import Deployment, Environment
from sunward.jobs.notification import notify
from sunward.operators.completion import TextModel
from sunward.plans.shortlist import Criteria
from sunward.sources.raw import Sources
from sunward.vocabulary import NOTIFICATION_TASK, REFRESH_TASK


def _refresh(
    sources: Sources, environment: Environment, label: str
) -> tuple[Deployment, int]:
    """Run the refresh task and return the deployment and the task's id in the run log."""
    # On a first deployment, reject invalid sources before creating anything. Later runs log the failure instead.
    is_first_deployment = not environment.is_deployed(sources.spark)
    if is_first_deployment:
        sources.check(environment.sources)
    deployment = Deployment(sources.spark, environment)

    def refresh() -> None:
        if deployment.vacation_spots.holds(label):
            return
        if not is_first_deployment:
            sources.check(environment.sources)
        deployment.configure(sources)
        deployment.publish_silver(sources)
        deployment.refresh(label)

    task_id = deployment.run_log.run(REFRESH_TASK, label, refresh)
    if not deployment.has_views():
        deployment.publish_silver(sources)
    return deployment, task_id


def deploy_and_refresh(
    sources: Sources, environment: Environment, run_id: int
) -> Deployment:
    """Run only the refresh task: validate sources, ingest staged files, publish silver and merge into gold."""
    return _refresh(sources, environment, f"run-{run_id}")[0]


def run_daily(
    sources: Sources,
    environment: Environment,
    run_id: int,
    recipient: str,
    model: TextModel,
    criteria: Criteria | None = None,
) -> Deployment:
    """Refresh an environment and, on success, write its recommendation to the outbox."""
    label = f"run-{run_id}"
    deployment, refresh_id = _refresh(sources, environment, label)
    criteria = criteria or Criteria(needs_attractions=environment.with_attractions)

    def write_recommendation() -> None:
        notify(
            deployment.vacation_spots.read(),
            deployment.outbox,
            run_id,
            recipient,
            model,
            criteria,
        )

    deployment.run_log.run(
        NOTIFICATION_TASK, label, write_recommendation, predecessor=refresh_id
    )
    return deployment
