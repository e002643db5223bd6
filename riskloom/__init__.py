"""riskloom: relational history tables to default-risk scores, on Spark.

The package rolls child tables up to one feature row per applicant, cleans and
encodes those rows from a declarative spec, profiles them, splits and
rebalances them, trains and tunes binary classifiers with Spark MLlib, and
returns metrics, curves, attributions and batch scores as DataFrames.

Layout:

- ``sources``: table readers, schemas and sinks (CSV, Parquet, saved models).
- ``functions``: column expressions (flags, lookups, ratios, money parsing, hashing).
- ``operators``: table-in, table-out building blocks (rollups, cleaning,
  encoding, sampling, metrics, profiling, models, search, attributions).
- ``plans``: the credit-risk recipe and the named jobs built from the operators.
- ``streaming``: Structured Streaming versions of scoring and payment rollups.
"""

__version__ = "0.1.0"
