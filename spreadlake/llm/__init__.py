"""Text corpus preprocessing for language model training: filter, deduplicate, tokenise and pack.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless its
docstring says otherwise, each operator handles edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Each row is a separate document, even if its `doc_id` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored or passed through; one with the same name as an output column is replaced.
"""
