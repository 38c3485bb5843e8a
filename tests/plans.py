"""Capture the physical plans of executed jobs, including their materialised intermediate steps."""

from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the plan of every query run in the block."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    last_id = max((run.executionId() for run in list_executions()), default=-1)
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]
