"""Jobs: each public function takes ``(spark, data_dir)`` plus keyword
parameters and returns a lazy DataFrame over the tables in ``data_dir``."""
