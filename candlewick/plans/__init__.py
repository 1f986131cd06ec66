"""Jobs over a data folder: each function takes (spark, data_dir, **parameters) and returns
a DataFrame. They read the stored tables, call the operators and optionally write results."""
