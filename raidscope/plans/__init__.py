"""Named jobs over a folder of collected tables: each takes ``(spark, base_dir)``
and returns a DataFrame. Jobs that can be stated in SQL carry a reference query
(DuckDB dialect, over views named after the tables) next to them."""
