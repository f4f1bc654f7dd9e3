"""Jobs and reports over the pipeline's tables, each taking (spark, warehouse_folder)."""
