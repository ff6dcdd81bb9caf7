"""promolens: promotional-offer analytics on Spark DataFrames.

The package loads and checks offer catalogues, attributes purchases to the
offers members were sent, measures completion and reward cost, prepares and
profiles member and purchase tables, and fits segmentation and response
models with MLlib.  Everything runs as Spark jobs; nothing large passes
through the driver.

Layout
------
sources/    readers and writers (parquet tables, JSON Lines offer feeds)
functions/  reusable column expressions and small DataFrame helpers
operators/  DataFrame -> DataFrame operators, one module per domain
plans/      whole queries and jobs: (spark, tables_dir) -> DataFrame
streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
