"""Structured Streaming jobs: the corpus, request, graph and spam jobs kept current as rows arrive.

Each job reads its table as a file stream (small files share a micro-batch), keeps
its counts as streaming state or in tables keyed by batch id, and writes
through ``foreachBatch`` so a replayed batch overwrites its own output. The
query checkpoint lets a restart continue without counting anything twice.
The jobs here run with an available-now trigger and return the final table.
"""
