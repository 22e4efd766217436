"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with a `text` column and treat null text as empty. Other columns pass
through unless an output column of the same name overwrites them. Operators that compare documents
also require an integer `doc_id`; see `corpus.deduplicate_by_doc_id` for how missing and duplicate
IDs are handled. Empty input produces empty output.
"""
