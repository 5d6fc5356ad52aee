"""servicelens: Spark jobs for IT service-management analytics.

The package predicts SLA breaches from incident text, scores the risk of
planned changes, suggests change attributes from a description, finds
similar past changes and evaluates the models behind all of these.  Every
job is a function from DataFrames to DataFrames, so it runs unchanged on a
laptop session or on a cluster.

Sub-packages:

* ``functions``  - Column expressions (labels, tokens, text cleaning, draws).
* ``sources``    - readers and writers: tables, exports, requests, models.
* ``operators``  - relational building blocks: change history, Bayes and
  character language models, similarity search, sampling, metrics, matrices
  and text models.
* ``plans``      - end-to-end jobs that read the tables and combine operators.
* ``streaming``  - Structured Streaming versions of the online jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
