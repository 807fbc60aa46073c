"""rankflow: Spark analytics for ranked boards captured repeatedly across markets.

A board (a trending list, a chart, a best-seller table) is captured once per
six-hour UTC window in each market.  The library validates and archives those
snapshots, rebuilds every item's path over time (momentum, lifecycles, churn,
reach), reports data quality and pipeline health, and trains an MLlib model
that predicts whether an item is still on the board the next day.

Layout:

* ``functions``  - column expressions shared by every operator (parsing, guarded
  ratios, time arithmetic, exact quantiles).
* ``sources``    - readers and writers for the archive, landed files and lookups.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks, grouped by topic.
* ``plans``      - whole jobs and reports taking ``(spark, base_dir)``.
* ``streaming``  - Structured Streaming forms of the collection and state jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
