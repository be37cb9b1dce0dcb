"""Text preprocessing for language model training: filtering, deduplication, scoring, packing and file formats.

The operators take a DataFrame with an integer `doc_id` column and a `text` column. Null text is
treated as empty. Other columns are ignored or passed through unchanged, regardless of their names.
"""
