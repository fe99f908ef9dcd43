"""Text and embedding preprocessing for language model training.

Filtering is in ``quality``, ``language``, ``licenses`` and ``pii``; similarity search in ``jaccard``,
``fingerprints`` and ``neighbours``; tokenization and sequence packing in ``bpe``, ``token_counts`` and ``packing``.
``queries`` applies each of them to a directory of tables. Nothing else in the library depends on this package.
"""
