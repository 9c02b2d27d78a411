"""tagrollup: consolidating tagged daily meter summaries with Spark.

Daily ``(sum, min, max, count)`` summaries per source and channel are joined
to key/value tags of their series and merged per tag value by day, by month
or over any range; results are upserted into keyed tables or exported as
tuple text, one folder per period.  Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
