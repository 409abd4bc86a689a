"""Text corpus preprocessing for language model training.

=================== ===========================================================================
``language_id``     Detects each text's language with a string-kernel classifier.
``simhash``         Groups near-duplicates by fingerprint, using pivot distance tables.
``decontamination`` Finds and removes benchmark passages with a suffix automaton.
``secret_scan``     Finds and redacts credentials using patterns and character Markov models.
``licenses``        Detects license texts and notices by their word bigrams.
``neighbours``      Searches embeddings with one vantage-point tree per shard.
``chat``            Turns every assistant reply into a training example.
``packing``         Packs documents into sequences with a grouping genetic algorithm.
``token_files``     Writes and reads token IDs with Elias-Fano document boundaries.
``warc``            Writes web archives and reads them in parallel by byte range.
=================== ===========================================================================

``queries`` applies each module to a folder of tables. Executor-side code is serialized with the
tasks, so executors need its third-party dependencies but do not need this package installed.
"""
