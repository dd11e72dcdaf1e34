"""Preparing text corpora for language-model training: token ids, near copies, repeated
passages, packing, chat transcripts, languages, web pages and vector search, each a Spark job
over whole tables."""
