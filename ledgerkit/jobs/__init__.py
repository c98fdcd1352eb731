"""Runnable jobs: each reads the detail tables from a folder, writes what it
must (marts, reports, audit events) under the shared checkpoint folder and
returns its result as a DataFrame.  Every public function takes
``(spark, source_dir)``."""
