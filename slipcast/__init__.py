"""slipcast: Spark-native feature extraction and time-to-failure regression for ordered sensor signals.

A labelled acoustic signal is cleaned, numbered by position and cut into fixed-size segments.
Every segment becomes one wide row of statistical, sequential and spectral features, computed
with DataFrame aggregates and windows. Boosted regression trees (Spark MLlib) are trained on
those rows with shuffled folds and early stopping, and score unlabelled probe segments.

Modules:

- ``slipcast.sources``: readers for the tables, CSV signals and manifests, and the CSV sinks.
- ``slipcast.operators``: segmentation, the feature calculators, quality reports and probes.
- ``slipcast.functions``: the feature registry and shared column expressions.
- ``slipcast.ml``: folds, imputation, boosted trees with patience, metrics and ensembles.
- ``slipcast.plans``: end-to-end jobs over a folder of tables, one function per job.
- ``slipcast.streaming``: Structured Streaming versions of validation and probe scoring.
"""

__version__ = "0.1.0"
