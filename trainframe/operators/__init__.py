"""DataFrame-to-DataFrame transformations. Any fitted state is also stored as a table.

A `key` argument names the primary key columns, which must be non-null and jointly unique.
"""
