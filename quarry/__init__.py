"""quarry: a PySpark-native data-mining library.

Wrangling, profiling, leakage-safe feature preparation, dimensionality
reduction, regression, tree ensembles, networks, clustering, association
rules, text and image features, model assessment and interpretation, all
expressed as DataFrame jobs that Spark plans, partitions and shuffles.

Layout:
    quarry.sources    readers, ingest validation and writers
    quarry.functions  column expressions and small numeric helpers
    quarry.operators  reusable DataFrame operators (DataFrame -> DataFrame)
    quarry.plans      named jobs over the loan, home, bank, trial, digit,
                      flower and document tables; each takes (spark, data_dir)
    quarry.streaming  Structured Streaming jobs over arriving feeds
"""

__version__ = "0.1.0"
