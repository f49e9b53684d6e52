"""Preparing documents for language-model training.

Each module holds one operator that takes and returns DataFrames: URL rules
(``urls``), language identification (``language``), line deduplication
(``lines``), nearest neighbours (``neighbours``), near-duplicate fingerprints
(``simhash``), licence scans (``licenses``), toxicity (``toxicity``), quality
rules (``quality``), sequence packing (``packing``, ``harmonic``), byte-level BPE
(``bpe``), ranked search (``ranking``) and spelling variants (``spelling``).  ``jobs`` applies each to a whole input table.
"""
