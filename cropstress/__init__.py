"""Regional crop-weather indicators on Spark.

Turns daily gridded temperature and precipitation into per-region daily means and
stress shares (heat, frost, dry spell, flood), attaches crop labels, and maintains
the results in a deduplicated metric warehouse.

Layout:

* ``sources``    readers and writers: grid table, shape documents, pipe-delimited
                 export files, warehouse tables (Parquet snapshots or JDBC).
* ``functions``  column expressions: longitude wrap, missing-value rules,
                 point-in-polygon, CSV field quoting.
* ``operators``  ``DataFrame -> DataFrame`` building blocks: landing, masks,
                 rolling windows, metric families, warehouse cleanup, reports.
* ``plans``      composite jobs: the yearly metric table, warehouse refresh, the
                 annual end-to-end run, multi-year backfill, per-table entry points.
* ``streaming``  Structured Streaming jobs that keep the canonical grid, the
                 regional metrics and the warehouse current as files arrive.
"""

__all__ = ["schemas"]
