"""fleetlake: point-of-sale analytics for a food-truck fleet on Apache Spark.

The package is a set of DataFrame jobs over the fleet's raw tables (orders,
order lines, trucks, menu, loyalty members, locations), third-party weather
and points of interest, a statement log and a grant log.

Layout:
    sources/    declared schemas, table readers, CSV loads, catalog jobs
    functions/  Column-level helpers: geography, masks, units, dates
    operators/  reusable multi-step operators (array-overlap join, graph
                closure, as-of join, running thresholds)
    plans/      the views and reports, one module per subject
    streaming/  file-stream loads and the streaming daily rollup
"""

__all__ = ["session"]
