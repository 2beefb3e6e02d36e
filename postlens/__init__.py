"""postlens: social-media engagement analytics on Spark.

Raw platform exports (Facebook, TikTok, Twitter/X, YouTube) are mapped to one
post table, labelled HIGH/LOW against each platform's median engagement,
turned into model features, scored by tree ensembles, explained with exact
tree Shapley values, and served to scoring requests in batch or as a stream.

Every public function takes and returns Spark DataFrames; the work runs as
Spark jobs (scans, projections, aggregations, joins, windows), never on the
Spark driver.
"""

__version__ = "0.1.0"
