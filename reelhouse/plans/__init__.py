"""Jobs: the film set, layer loads, reports and the star schema, each a function of (spark, data_dir)."""
