"""Preparing large text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``, ``lang``,
``source`` and whatever else it carries) and returns a DataFrame.  Spark reads,
partitions and shuffles the rows; inside a task, numpy and the public tokenizer
libraries work on one bounded batch or block of documents at a time.

* ``quality_rules`` - per-document checks and verdicts on whole hosts
* ``line_dedup`` - removes passages of lines that stood earlier in the corpus
* ``substring_dedup`` - removes word sequences that an earlier document has
* ``simhash`` - near-duplicate groups from 64-bit fingerprints
* ``secrets`` - finds credentials by pattern and by how random a string looks
* ``toxicity`` - a subword classifier of toxic texts
* ``piece_codec``, ``token_counts``, ``packing`` - tokenizer round trips, token
  counts and packing into training sequences
* ``fill_in_middle`` - rearranges texts for training on missing middles
* ``html_text`` - the main text of web pages
* ``importance`` - draws the documents most like a target collection
* ``nearest`` - approximate nearest neighbours of vectors
* ``queries`` - each operator with its production parameters, over the tables of a folder
"""
