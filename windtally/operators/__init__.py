"""DataFrame-to-DataFrame building blocks of the statistics jobs.

Each function takes and returns DataFrames and never collects rows to the driver, except for
single-row summaries (sizes, bounds) used to size a plan.
"""
