"""Jobs and analyses that take (spark, tables_dir), with reference SQL beside them."""
