"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents, pages or vectors table:

* ``pieces``: SentencePiece encoding with seeded merge dropout, and decoding
* ``vector_search``: exact top-k search by inner product
* ``main_text``: the article of a web page
* ``exact_duplicates``: groups of equal texts
* ``token_counts``: greedy longest-match token counts
* ``toxicity``: toxicity scores from compression lengths
* ``near_duplicates``: groups of nearly equal texts
* ``sharding``: a reproducible shuffle into shards
* ``packing``: token sequences of one length with little padding
* ``quality``: quality scores from word vectors
* ``alignment``: which tokens of two tokenizers cover the same bytes
* ``infilling``: texts rearranged for filling in the middle
* ``quality_rules``: quality rules with cutoffs that rarely reject a good text

``jobs`` applies each operator to a folder of tables.
"""
