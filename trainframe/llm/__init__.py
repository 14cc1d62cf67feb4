"""Text corpus preparation for language model training: scans, filters, deduplication and packing.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column. Other columns
are not read unless documented and may have any name. Null text is treated as an empty string, text
is never truncated on read, and empty input produces an empty result. Each operator documents how
it handles null and duplicate IDs.
"""
