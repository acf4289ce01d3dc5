"""quarry: Spark-native customer-history and text-statistics pipelines.

Two families of batch and streaming jobs, all written as plain Spark
DataFrame code so that Catalyst plans them and executors run them:

* the customer pipeline: delivered CSV feeds land in bronze tables with
  lineage, are normalised and checked by data-quality rules into silver and
  quarantine tables, checked for referential integrity, and folded into a
  Type 2 slowly changing customer dimension;
* word statistics over plain text: tokenising, word frequencies, distinct and
  once-only words, first-letter histograms, and sketches for texts too large
  to count exactly.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
