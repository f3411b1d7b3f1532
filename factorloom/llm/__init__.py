"""Text preprocessing for language-model training: filtering, deduplication and tokenization.

The rest of the library does not depend on this package. ``corpus`` defines the id and null-text
rules shared by all operators, and ``jobs`` applies each operator to a folder of tables.
"""
