"""eventtally: Spark-native analytics for activity logs, product click logs and integer arrays.

The library is a set of lazy DataFrame functions plus a few batch and streaming jobs built from them:

* ``eventtally.operators`` -- composable DataFrame -> DataFrame operators (minute counts, row blocks,
  clock-aligned buckets, peaks, click-through rates, price tiers, pair sums, sketches, data quality).
* ``eventtally.functions`` -- Column-level helpers (strict time parsing, minute keys, price tiers).
* ``eventtally.sources`` -- readers and writers with declared schemas and file-count policies.
* ``eventtally.plans`` -- named queries over a folder of tables, and the batch jobs that store results.
* ``eventtally.streaming`` -- Structured Streaming versions of the activity and click jobs.
"""

__version__ = "0.1.0"
