"""larder: Spark jobs for a meal-delivery business's customer and order data.

The package rebuilds a data team's daily and weekly workflows as Spark
DataFrame jobs: file ingestion with lineage, a weekly order export for a
mail partner, batched customer enrichment, menu-planning tables, privacy
erasure, table migrations, and log and table checks.

Layout:

* ``sources``   -- readers, writers and table maintenance (loads, swaps).
* ``functions`` -- Column expressions shared by the jobs.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the business jobs, one module per workflow.
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
