"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each job is a class that stores all its state in one folder. `writer(stream)` returns a stream writer
that can be started with any trigger, and `read()` returns the current result. A new instance on the
same folder resumes where the previous one stopped. Jobs that accept `options` forward them to
`sinks.LiveTable`; the `name` option exposes the result to other readers under that catalog name.
"""
