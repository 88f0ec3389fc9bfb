"""Jobs: each reads the feed tables from a folder, runs operators and returns its result.

Every job takes ``(spark, tables_dir, ...)``; keyword parameters carry the
defaults callstream ships. Jobs that must deliver output write it (to the
folder given, or a new folder under ``spark.checkpoint.dir``) before returning.
"""
