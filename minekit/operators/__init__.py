"""DataFrame-to-DataFrame building blocks of the jobs: text statistics, lookups, degrees, PageRank, linear scoring, ordered SGD, ROC, global positions and approximations."""
