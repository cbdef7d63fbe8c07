"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame;
optional arguments write the job's outputs to new folders."""
