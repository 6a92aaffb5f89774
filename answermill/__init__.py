"""PySpark jobs that turn question-and-answer dumps into document corpora for language models."""
