"""vigil: Spark-native analytics for sparse, irregular, multivariate clinical time series.

The library ingests per-stay bedside record files, cleans them with range and unit
rules, profiles cohorts and single records, compresses series into symbolic (SAX)
form, fits one multi-task Gaussian process per record and trains a class-balanced
boosted-tree mortality model. Every operator is a DataFrame transformation that
runs over all records at once.
"""

__version__ = "0.1.0"
