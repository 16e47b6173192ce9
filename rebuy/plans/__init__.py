"""End-to-end jobs over the retail warehouse.

Each public job takes ``(spark, warehouse_dir)`` and returns a DataFrame; jobs
that persist a result write it below the session's shared folder (see
``rebuy.session``) and return the written table.
"""
