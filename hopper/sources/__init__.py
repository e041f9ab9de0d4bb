"""Sources: relational tables (JDBC or Parquet/catalog) and landing files."""
