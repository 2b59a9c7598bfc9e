"""Staffing-ratio analytics on Spark.

Turns staff records and student counts into comparable staffing rates for
units (school systems), regions and the state, and writes them as a star
schema for dashboards.  Entry points are the jobs in :mod:`staffrate.plans.jobs`
and :func:`staffrate.plans.refresh.refresh_dashboard`.
"""
