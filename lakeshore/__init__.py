"""lakeshore: everyday warehouse data work as Spark DataFrame jobs.

The package holds five families of jobs, each built from Spark's own
DataFrame, SQL and Structured Streaming APIs:

* retail hold-and-release and sales enrichment (``plans.retail``),
* Type 2 history of changing tables (``plans.scd2``),
* vaccination slot matching from landed API polls (``plans.slots``),
* title recommendations from landed similarity and rating responses
  (``plans.recommend``),
* order entry staging, cleaning and warehouse load (``plans.orders``).

``operators`` holds the reusable DataFrame -> DataFrame steps, ``sources``
the readers and writers, ``functions`` column-level helpers, ``plans`` the
end-to-end jobs and reports, and ``streaming`` the continuous variants.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
