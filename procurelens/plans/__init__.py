"""Built-in reports: functions of `(spark, data_dir)` that apply operators to a directory of source tables.

Each module has a companion `<module>_sql.py` with the equivalent DuckDB SQL; the tests compare their results.
"""
