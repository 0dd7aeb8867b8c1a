"""minekit: word association, peer-graph ranking and spam scoring as Spark DataFrame jobs.

Subpackages:

- ``sources``: parse the raw tables (corpus lines, word requests, adjacency lines,
  labelled instances, saved text models) into typed DataFrames, with quarantine
  outputs for unusable rows.
- ``functions``: column expressions shared by the jobs (tokenizer, text-literal codecs).
- ``operators``: DataFrame-to-DataFrame building blocks (counts, pairs, PMI,
  degrees, personalized PageRank, linear scoring, ordered SGD, ROC area).
- ``plans``: the jobs a data team runs, each reading tables from a folder and
  returning (and where asked, writing) a result table.
- ``streaming``: Structured Streaming versions of the jobs that keep state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
