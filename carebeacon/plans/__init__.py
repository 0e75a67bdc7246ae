"""Named queries: functions of (spark, data_dir) that run a job or operator on a table directory.

Queries never modify `data_dir`. Those that write use a scratch folder, cloning any stored table
they would alter, and return the written data. Each query's `.sql` file is an equivalent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
