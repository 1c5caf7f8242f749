"""Named jobs over a directory of tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Where a job's result can be stated
in SQL, the module also carries that statement as a constant (DuckDB dialect,
tables registered as views under their names); the tests compare the two.
"""
