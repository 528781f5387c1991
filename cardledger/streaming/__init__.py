"""Structured Streaming versions of the live analyses.

Every job reads new Parquet files of payments from a landing folder, keeps its
progress in a checkpoint folder and writes to an output folder, both below the
cluster's shared storage.  Started again with the same folders, a job resumes
where it stopped: files already processed are not read again and no result is
counted twice.  No job sets a watermark, because late payments must still
count however late they arrive.
"""
