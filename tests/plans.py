"""Test helpers for inspecting Spark query plans and partition skew."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_OR_BROADCAST_CONF = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}


def create_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the formatted plan of each query run in the block."""

    def iter_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    plans = []
    yield plans
    for execution in iter_executions():
        if execution.executionId() <= last_execution_id:
            break
        plans.append(execution.physicalPlanDescription())


def get_shuffled_columns(plans: list[str]) -> list[str]:
    """Return the input columns of each shuffle exchange in the formatted plans."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
