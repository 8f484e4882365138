"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents, pages or conversations:

``simhash``       near-duplicate components from 64-bit SimHash fingerprints;
``exact_dedup``   byte-identical texts found by a distributed content sort;
``passages``      removal of passages that occur more than once, by suffix sorting;
``suffix_sort``   blockwise suffix sorting of one shard's texts;
``periodic_runs``  stretches of words that repeat themselves, reduced to one period;
``language``      language identification with word-first n-gram backoff;
``quality``       text measures and per-group adaptive thresholds;
``licenses``      licence notices recognised by bigram overlap;
``byte_bpe``      byte-level BPE encoding and decoding;
``token_counts``  token counts through distinct pre-tokens;
``chat``          chat rendering with token-aligned loss masks;
``packing``       best-fit packing of documents into training sequences;
``hard_negatives``  hard negatives of embeddings from an inverted multi-index;
``warc``          WARC archives with a byte-range index;
``components``    connected components, shared by the duplicate operators;
``jobs``          the operators applied to whole tables, as ``(spark, tables_dir)`` jobs.

Operators read only the columns they name and return their own columns keyed by
the row's id, so extra input columns never clash with results.
"""
