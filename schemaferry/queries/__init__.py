"""Every job and report as a function of ``(spark, data_dir)`` over a migration snapshot.

``data_dir`` is a read-only ``Snapshot`` folder. Jobs that write use their own scratch tables in
the session's shared folder. Each module has a matching ``<module>_sql.py`` with an independent
DuckDB SQL reference implementation that the tests compare results against.
"""
