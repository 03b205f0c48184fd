"""Timesheet analytics on Spark.

The library turns saved time-tracking data (team rosters, time entries and task
documents fetched from a project-management service) into timesheet reports:
each user's hours and share per project, hours per task, and a project-by-time
grid with totals, plus the ingestion, history and data-quality jobs that keep
those inputs current. Every function maps DataFrames to DataFrames; the period
and the report zone are arguments and no function changes session settings.
"""

from timeledger.settings import ReportSpec
from timeledger.plans.report import WeeklyReport

__all__ = ["ReportSpec", "WeeklyReport"]
__version__ = "0.1.0"
