"""dqforge: a Spark-native data-quality engine for delivered tabular data.

It infers a column catalog from raw tables, turns an edited catalog into rules,
checks datasets for missing, repeated, sensitive and encoded values, profiles
numeric measures, scores each dataset, repairs the data into a curated zone and
scores it again. Side jobs build a source-to-column graph and harvest a drug
dictionary from stored web pages. Everything is a DataFrame operation.
"""
