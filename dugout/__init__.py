"""dugout: game-log analytics on Spark.

Ingests schedules and box scores, builds rolling form features per team and per
starting pitcher, profiles, cleans and scales them, trains small neural regressors
data-parallel across the cluster, and turns predicted runs scored and allowed into
win rates that can be compared with real results.

Every step is a DataFrame -> DataFrame operator that also works on other entity time
series; the jobs in :mod:`dugout.plans` compose them and take table folders as
arguments.
"""

__all__ = ["schemas", "session"]
