"""Serve and monitor versioned support vector models on Spark.

Models are PMML documents stored as rows, announcements of new versions are
rows, and serving is a join: every labelled event is tagged with each model
version of its application announced so far, scored with that version's
kernel, classified, and counted toward the version's running accuracy.  The
same DataFrame functions back the batch jobs in :mod:`modelserve.plans` and
the Structured Streaming jobs in :mod:`modelserve.streaming`.
"""

__all__ = ["config"]
