"""Text corpus preprocessing for language models: filtering, deduplication, mixing, tokenization and archiving.

Nothing else in the library depends on this subpackage.
"""
