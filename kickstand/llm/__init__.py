"""Text preprocessing for language-model training: filter, deduplicate, score, tokenize and pack.

The operators take a DataFrame with a ``text`` column and, for per-document output, an integer
``doc_id``. Unless documented otherwise, each operator

- treats null text as an empty string and never truncates its input text;
- processes rows independently, preserving duplicate rows and null ids;
- returns an empty DataFrame with the usual schema for empty input;
- overwrites input columns that share a name with an output column, and ignores extra columns.

Nothing else in the library imports this package.
"""
