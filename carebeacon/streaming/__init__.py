"""Structured Streaming jobs that incrementally update a table from an input folder.

Each job returns its running query. With a trigger interval in `every`, such as "1 minute", it runs
until stopped; otherwise it processes the available data and stops. In both cases it resumes from
its own checkpoint in the output folder. Jobs that look up people can share one `index` folder.
"""
