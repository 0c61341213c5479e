"""caseframe: case-management analytics as Spark DataFrame jobs.

The package builds and serves a wide case-activity snapshot from entity,
activity and assignment-trail tables, rolls up module balances, reconciles a
table with its replica, audits staff role assignments and groups batch-job
log lines into runs to report the failed ones.  Every operator is a function
from DataFrames to a DataFrame; Spark plans and runs all of the work.
"""

__version__ = "0.1.0"
