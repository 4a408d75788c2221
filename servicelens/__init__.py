"""servicelens: maintenance-request analytics on Spark.

Reduces a change feed of maintenance requests to current state, labels it
with its lookups, cleans typed-in dates, costs, urgency levels and provider
names, and computes the dashboard's indicators, breakdowns, rankings,
failure-category diagnostics and streaming aggregates as DataFrame jobs.
"""

__version__ = "0.1.0"
