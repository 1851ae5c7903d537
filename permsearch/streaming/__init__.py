"""Structured Streaming jobs: search, response rendering and corpus merge.

Each job reads files as they arrive, processes every micro-batch with
``foreachBatch`` and writes the batch's rows to its own ``batch_id=<n>``
folder, overwriting it; a replayed batch after a restart therefore rewrites
the same rows.  Progress is kept in the checkpoint folder given by the caller.
"""
