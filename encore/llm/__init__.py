"""Preparing text corpora for language-model training: identification, extraction, archiving,
deduplication, decontamination, scoring, sharding and packing, as Spark DataFrame jobs."""
