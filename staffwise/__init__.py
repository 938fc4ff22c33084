"""staffwise: workforce planning analytics on Spark.

Turns landed issue-tracker pages into pseudonymised task, employee and project
tables, estimates effort, tags tasks with skills, profiles employees, recommends
candidates under skill and monthly capacity limits, and publishes planning
reports.  Every operator is a DataFrame -> DataFrame function; jobs in
``staffwise.plans`` wire them to tables on disk.
"""

import sys

from pyspark import cloudpickle

# Python steps that run on executors (the description walk, the capacity scan,
# the Gram matrix) are shipped by value, so executors need no copy of this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
