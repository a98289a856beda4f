"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. They all handle
edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Operators that compute metrics return one row per input row, preserving duplicate rows and null ids.
- Operators that filter or rewrite preserve the input columns. Extra columns pass through without being read,
  regardless of their names or values.
- Empty input produces an empty result with the usual schema.
"""
