"""leadtime: delivery-time analytics for marketplace order data on Apache Spark.

The package turns raw order, order-line, seller, customer and geolocation tables into
labelled delivery datasets, profiles and cleans them, trains gradient-boosted models of
how many days an order takes to arrive, scores tables and request streams, and reports
weekly drift and data-quality metrics.  Every job is a DataFrame plan that Catalyst and
adaptive query execution optimise; Python only assembles plans.

Sub-packages:

* ``sources``   -- declared schemas, source readers, stored-table sinks.
* ``functions`` -- column expressions (timestamp parsing, labels, calendars).
* ``operators`` -- reusable DataFrame -> DataFrame operators (filters, quantiles,
  profiles, drift tests, ranking).
* ``plans``     -- the jobs a data team runs: preparation, exploration, monitoring,
  request validation.
* ``model``     -- MLlib pipelines: training, tuning, publishing, scoring.
* ``streaming`` -- Structured Streaming jobs over scoring requests.
"""

__version__ = "0.2.0"
