"""Text corpus preprocessing for language-model training.

*Documents* are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise,
null text is treated as empty, rows with a null or duplicate ``doc_id`` are processed normally,
extra columns are ignored regardless of name, and empty input produces an empty result.

Nothing outside this package depends on it.
"""
