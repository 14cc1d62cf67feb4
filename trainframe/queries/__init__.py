"""Predefined queries over a folder of the standard tables.

Every public function takes `(spark, sf_dir)` and returns a DataFrame. Those that also write tables,
models or reports accept an `output` folder, which defaults to a new folder inside the cluster's
shared folder. The `*_sql` modules define equivalent DuckDB SQL queries for the tests.
"""
