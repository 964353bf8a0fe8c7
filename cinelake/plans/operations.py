"""Operations jobs: infrastructure deployment timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import session
from cinelake.operators.deploy import lifecycle_durations
from cinelake.sources.tables import read_table


def deploy_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time and success of each resource, longest first."""
    session.prepare(spark)
    return lifecycle_durations(read_table(spark, data_dir, "deploy_events"))


# Reference SQL (DuckDB dialect) for tests.
DEPLOY_DURATIONS_SQL = """
WITH r AS (SELECT * FROM deploy_events WHERE LogicalResourceId <> stack_name),
s AS (
    SELECT stack_name, LogicalResourceId, min(Timestamp) AS st,
           arg_min(ResourceType, (Timestamp, event_id)) AS ResourceType
    FROM r WHERE ResourceStatus = 'CREATE_IN_PROGRESS' GROUP BY 1, 2
),
e AS (
    SELECT r.stack_name, r.LogicalResourceId, min(r.Timestamp) AS et
    FROM r JOIN s USING (stack_name, LogicalResourceId)
    WHERE r.ResourceStatus IN ('CREATE_COMPLETE', 'CREATE_FAILED') AND r.Timestamp >= s.st
    GROUP BY 1, 2
)
SELECT s.stack_name, s.LogicalResourceId, s.ResourceType,
       (epoch_us(e.et) - epoch_us(s.st)) / 1e6 AS seconds,
       NOT EXISTS (
           SELECT 1 FROM r WHERE r.stack_name = s.stack_name AND r.LogicalResourceId = s.LogicalResourceId
             AND r.Timestamp = e.et AND r.ResourceStatus = 'CREATE_FAILED'
       ) AS success
FROM s JOIN e USING (stack_name, LogicalResourceId)
"""
