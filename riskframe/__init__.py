"""Spark-native credit-risk analytics for mobile-money payment data.

The package turns raw payment transactions into per-customer behavioural
features, derives a stand-in risk label from recency, frequency and spend,
encodes features by weight of evidence, trains and evaluates classifiers with
MLlib, and scores customers in batch or as a stream.

Layout:
  sources    reading and writing tables (transactions, requests, model tables, CSV)
  functions  column expressions and distributed helpers (UTC calendar, ordering, quantiles)
  operators  DataFrame-to-DataFrame building blocks and fitted MLlib stages
  plans      end-to-end jobs over a data folder, one function per job
  streaming  Structured Streaming scoring
"""

__version__ = "0.3.0"
