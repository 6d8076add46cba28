"""Jobs and reports over landed tables, each a function of (spark, folder).

``folder`` holds the landed tables as ``<name>.parquet``.  Run parameters
(run time, lookback, instants) are keyword arguments whose defaults follow
the deployment's schedule in :mod:`tidemark.plans.schedule`.
"""
