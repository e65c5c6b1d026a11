"""Named queries that expose each job as a function of a Spark session and a data directory.

The directory contains these Parquet tables: `games`, `teams`, `csv_lines`, `matchup_requests`, `submission_rows`,
`scored_rows`, `batch_scores`, `loss_history`, `team_embeddings` and `saved_models`. Queries that write files use a new
directory under `spark.checkpoint.dir`; call the underlying job in `plans` or `streaming` to set the output path.

Queries that can be expressed in plain SQL have a matching `*_SQL` constant with a DuckDB reference implementation.
The reference SQL favours clarity over performance, and the tests compare the query's result against it.
"""
