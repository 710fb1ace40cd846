"""tallyho: customer and operations analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``   declared schemas, table readers, stored-table and checkpoint locations
- ``functions`` column expressions for cleaning and exact arithmetic
- ``operators`` reusable, skew-aware building blocks (neighbours in a history,
                global numbering, per-group extremes, billing-date expansion)
- ``plans``     the analyses, one module per business area
- ``streaming`` incremental versions of the cleaning, loading and upsert jobs
"""
