"""End-to-end jobs.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame; nothing is collected.  Jobs that
publish a report also have a ``write_*`` companion that writes text output.
"""
