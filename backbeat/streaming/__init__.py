"""Structured Streaming jobs over landed play polls.

Polls land as files in a folder; the jobs read them with the declared poll
schema, keep their progress in a checkpoint folder and can be stopped and
restarted at any micro-batch. No job has a lateness cutoff: a poll landed
weeks after its plays still counts, so keyed state is kept without a
watermark (the key is a play, so state grows with distinct plays, like the
fact table itself).
"""
