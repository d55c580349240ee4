"""Built-in jobs over a data directory. Each takes `(spark, data_dir)` and returns a flat DataFrame.

The data directory is never modified. Jobs that write use a new store in the shared scratch
directory, so each is an end-to-end dry run. Use `tillbook.plans` to modify your own store.
"""
