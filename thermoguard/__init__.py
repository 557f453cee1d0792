"""Anomaly detection for room temperature sensors, built on Spark.

Batch jobs prepare raw readings into a labeled training table, fit and evaluate a
class-balanced logistic regression, and score tables with frozen models. Streaming
jobs score JSON messages from an input topic and route each one to a normal,
anomaly or reject output.

Subpackages:

- ``sources``: table, CSV and topic readers and writers.
- ``functions``: column expressions (bands, codes, payload fields, formatting).
- ``operators``: DataFrame-to-DataFrame steps (preparation, statistics, split,
  model fitting and scoring, metrics).
- ``streaming``: message judging, routing and feeds as Structured Streaming queries.
- ``plans``: end-to-end jobs that take a session and a data folder.
"""

__version__ = "0.1.0"
