"""paddock: Spark jobs for a motor-racing results archive.

Start from `paddock.jobs`, which has one `(spark, archive_folder)` function per query;
the modules under `paddock.plans` hold the DataFrame-level building blocks.
"""
