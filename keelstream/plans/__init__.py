"""Jobs: each function takes (spark, base_dir) and returns a DataFrame.

They read the topic and file tables below ``base_dir`` and compose the
sources, operators and sinks of this package.  Sink jobs write below the
session's shared checkpoint folder and return the table read back.
"""
