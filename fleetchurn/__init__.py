"""Customer churn analytics for a fleet fuel-card business, built on Spark.

The package turns raw customer, card and purchase extracts into per-customer
features, churn labels and importance scores; profiles and prepares them;
trains and evaluates churn models with Spark MLlib; rescores customers after
what-if changes to a segment; and publishes prediction, alert and entity-graph
tables.  Every step is a DataFrame transformation or an ML pipeline stage, so
the work runs on the cluster and only fitted state (bounds, vocabularies,
model parameters) ever reaches the driver.

Layout:

* ``functions``  - column expressions: seeded hashing, dates, business rules.
* ``sources``    - declared schemas, raw-table readers and the versioned table store.
* ``operators``  - DataFrame-in, DataFrame-out building blocks.
* ``plans``      - multi-stage batch jobs that write stored tables.
* ``streaming``  - Structured Streaming jobs over transaction deliveries.
* ``jobs``       - one function per published query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
