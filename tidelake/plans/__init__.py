"""Table-level jobs of the retail platform, built from the generic operators.

Each public function taking ``(spark, data_dir)`` reads the platform's landed tables from
``data_dir`` (one Parquet dataset per table name) and returns a lazy DataFrame.
"""
