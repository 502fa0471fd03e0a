"""cabmeter: taxi-trip fare analytics and fare modelling on Spark.

The package turns raw trip records into cleaned feature rows, splits them
reproducibly, computes scaling statistics, and tunes, trains, saves and scores
an embedding-based neural fare regressor.  Every per-row step runs on Spark
executors as DataFrame operations; only small aggregates (statistics, model
weights, trial results) ever reach the Spark driver.

Sub-packages:

* ``functions``  - column expressions (distance, time parsing, hashing, losses)
* ``sources``    - readers for the trip, request, model and trial tables and
                   for raw CSV drops
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, splits,
                   quantiles, statistics, batching)
* ``model``      - the network: weight layout, validation, scoring, training
* ``tuning``     - search space, trial evaluation, history and proposals
* ``plans``      - the named jobs, each a function of (spark, data_dir)
* ``streaming``  - Structured Streaming versions of the ingest and
                   aggregation jobs
"""

__version__ = "0.1.0"
