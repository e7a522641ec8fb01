"""Built-in jobs that read the landing tables, with one module per source type.

A job is a function ``job(spark, source_dir, ...) -> DataFrame``. A job that persists tables also
takes a ``warehouse`` directory, writes to ``<warehouse>/<job name>``, and resumes from that state
on the next run. Without a warehouse it starts from scratch in the session's shared directory.
"""
