"""Preparation of training text: quality and toxicity models, de-duplication, mixing,
sharding, token counts, segmentation and language-model scores.

Every job takes a documents table (doc_id, text, lang, source, n_chars; more columns may
follow) and plans its work so that one hot source, text or key never lands in one task.
"""
