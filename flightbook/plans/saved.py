"""Batch execution of saved plans."""

import logging

from pyspark.sql import DataFrame

from flightbook.plans.layer import MetricLayer
from flightbook.plans.resolve import Plan, PlanRejectedError, resolve

log = logging.getLogger(__name__)


def execute_saved_plans(plans_df: DataFrame, layer: MetricLayer) -> DataFrame:
    """Execute every valid saved plan, logging resolution notes and rejection reasons.

    Saved plans are hand-written configuration needed to build the query, so they are collected to
    the driver. Fact data is never collected.
    """
    plans = {}
    for row in plans_df.collect():
        try:
            plans[row.plan_id] = resolve(
                layer.model, Plan.from_saved(row.asDict(recursive=True))
            )
        except PlanRejectedError as error:
            log.warning("plan %d is rejected: %s", row.plan_id, error)
            continue
        for note in plans[row.plan_id].notes:
            log.info("plan %d: %s", row.plan_id, note)
    return layer.answer_all(plans)
