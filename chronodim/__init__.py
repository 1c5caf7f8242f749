"""Type 2 slowly changing dimensions on Spark.

The package keeps the full version history of a large dimension table in plain
Parquet: it merges update batches (closing changed versions and inserting new
ones), audits and repairs the history, generates reproducible dimensions and
update batches, and clusters, compacts, copies and cleans up the stored files.

Layout:

* ``functions`` -- column expressions (key formats, seeded draws, change tests).
* ``sources``   -- readers for the dimension, update batches and storage listings.
* ``operators`` -- DataFrame-to-DataFrame operators: batch hygiene, the merge,
  history queries, storage layout, generators and statistics.
* ``plans``     -- named jobs over a directory of tables, each returning a
  DataFrame; stored jobs write through ``plans.stored``.
* ``streaming`` -- Structured Streaming jobs over the update stream.
"""

from chronodim.spec import PRODUCT_SPEC, Scd2Spec

__all__ = ["PRODUCT_SPEC", "Scd2Spec"]
