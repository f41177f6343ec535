"""Write jobs: the incremental load, its repairs, and maintenance of the target, history and snapshots.

Each job takes the tables it modifies as arguments. A companion function taking `(spark, data_dir)` dry-runs the job
on temporary copies of a data folder's tables and returns the result for inspection before a real run.
"""
