"""Storage backends: Parquet warehouse tables, SQL databases and the cluster's shared scratch directory."""
