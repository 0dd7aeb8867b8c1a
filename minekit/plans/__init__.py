"""Jobs of (spark, data_dir): each reads the tables of a folder and returns a table, with the DuckDB SQL that states its result."""
