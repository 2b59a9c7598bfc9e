"""The staffing analysis: named tables, jobs and the dashboard refresh."""
