"""tarmac: airline on-time performance analytics on Spark.

Load yearly flight CSV files into a year-partitioned Parquet fact table
(``tarmac.sources``), keep eight per-year summaries of it
(``tarmac.operators.summaries``), and answer questions over any range of years
(``tarmac.operators.analyses``).  Named jobs over a folder of tables live in
``tarmac.plans.catalog``; command-line jobs in ``tarmac.plans.jobs``; streaming
jobs in ``tarmac.streaming``.
"""

__version__ = "0.1.0"
