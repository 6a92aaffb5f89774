"""Predefined queries over a snapshot. Each takes (spark, snapshot directory) and returns a DataFrame.

Reports read the snapshot's tables directly. File-based jobs are replayed: the snapshot's files are restored
to a scratch store, the job runs there as it would in production, and its output is read back as the result.
"""

# The user whose folders the replayed jobs write to, and the prompt that they send.
USER = "alder"
PROMPT = "Rewrite the answer. Return only JSON."

# Cutoff for jobs that run twice: rows before this timestamp form the first load.
SECOND_LOAD_START = "TIMESTAMP_LTZ '2024-06-01 00:00:00Z'"
