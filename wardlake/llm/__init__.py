"""Prepare a text corpus for language model training: filter, deduplicate, mix, score and tokenize it.

Unless documented otherwise, every operator follows these conventions:

- All input rows and columns are preserved, and output columns are added. An input column with the same
  name as an output column is overwritten; no other names are reserved.
- Null text is treated as an empty string, and texts are never truncated.
- Ids are integers and need not be unique. Null ids sort last, and ties between equal ids
  are broken by a hash of the text.
- Empty input produces an empty result with the usual output schema.
"""
