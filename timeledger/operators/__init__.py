"""DataFrame-to-DataFrame operators of the timesheet reports and jobs."""
