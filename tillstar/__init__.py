"""tillstar: a Spark-native retail sales warehouse.

Raw store feeds (a landed record table or raw CSV upload lines) are cleaned,
de-duplicated and validated, split into a star schema of product, retailer and
date dimensions around a sales fact table, checked, and published as a whole.
Reports run on the published warehouse or straight from the feed.

Every job is a ``DataFrame -> DataFrame`` transformation built from Spark's
built-in column expressions, so Catalyst can push filters and prune columns
and the work scales out with the cluster.
"""

__version__ = "0.1.0"
