"""PySpark churn analytics jobs for an online game.

``plans`` contains the batch jobs and ``streaming`` their streaming counterparts. Both are built
from ``operators`` and ``models`` (DataFrame transformations), ``sources`` (readers and writers)
and ``functions`` (SQL expressions).
"""

__version__ = "0.1.0"
