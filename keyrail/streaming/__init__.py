"""Structured Streaming forms of the jobs.

Every job reads a topic folder as a file stream with a declared record
schema, keeps its progress in a checkpoint below the shared folder, and
appends to an output folder; a restart from the same checkpoint reads only
files not yet processed and the file sink commits each micro-batch exactly
once.
"""
