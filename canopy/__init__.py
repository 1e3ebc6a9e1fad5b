"""canopy: cloud cost and resource-hierarchy analytics on Spark.

Modules:

* ``canopy.functions`` - column expressions (path segments, exact money sums, UTC dates, trims)
* ``canopy.sources``   - readers for the billing export, the resource tree, label sheets, ...
* ``canopy.sinks``     - table writers: new tables, snapshots, partition loads, key-value cells
* ``canopy.operators`` - DataFrame-in, DataFrame-out building blocks per domain
* ``canopy.plans``     - runnable jobs, each reading a table set folder and returning its result
* ``canopy.streaming`` - Structured Streaming versions of the ingest, cost, label and document jobs
"""

__version__ = "0.1.0"
