"""Structured Streaming jobs that keep marts and the run audit current as data arrives.

No watermark drops anything: late postings and repeated audit events are
folded in whenever they arrive.  Each micro-batch is applied with
``foreachBatch`` as an idempotent replacement of the keys or days it touches,
so a batch replayed after a restart from the checkpoint changes nothing.
"""
