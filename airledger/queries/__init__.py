"""Ready-made queries, each a function of a session and a folder of input tables.

Beside each module, ``<module>_sql`` states the same results as plain DuckDB SQL for cross-checking.
"""
