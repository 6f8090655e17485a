"""Incremental versions of the reports on Structured Streaming.

Sources are folders that receive delivered files; progress is kept in a checkpoint folder,
so a stopped stream resumes with the first unprocessed file. Sinks are written per
micro-batch into write-once ``epoch=<batch id>`` segments: a batch replayed after a failure
finds its segment committed and adds nothing, which makes every sink exactly-once without
ever deleting or overwriting output.
"""
