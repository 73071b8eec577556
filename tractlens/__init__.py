"""tractlens: loan-level mortgage analytics on Spark.

Builds a dimensional warehouse from raw loan files and wide monthly county
delinquency series, answers business questions about loan terms by geography,
borrower profile and loan purchaser, and runs the statistics behind the
reports (t-tests, least squares, logistic regression, correlation), all as
DataFrame and Spark SQL jobs.
"""

from tractlens.sources.tables import RawTables
from tractlens.workload import Scope, Workload

__all__ = ["RawTables", "Scope", "Workload"]
