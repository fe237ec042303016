"""retentio: customer analytics for order data on Apache Spark.

Cohort retention, recency/frequency/monetary scoring, customer value and
satisfaction classes, repeat-purchase intervals, product and seller reports,
feature scaling and k-means segmentation, and table changes with an audit
trail, in batch or streaming form.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the work stays in the executors.
"""

__version__ = "0.1.0"
