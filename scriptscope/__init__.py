"""Spark jobs for dialogue transcripts: who speaks, who is absent, what sets each writer apart,
and how positive each speaker sounds.

Layers:

* ``functions`` - column expressions (label cleaning, tokenizing, log-odds, guarded ratios).
* ``sources`` - readers and writers for transcript, alias, score and word-list tables.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans`` - end-to-end jobs that read the tables of a folder and return a result table.
* ``streaming`` - Structured Streaming versions of the ingest and speaker-count jobs.
"""

__version__ = "0.1.0"
