"""Operators that prepare training corpora for language models.

Each module holds one operator on documents or embeddings; ``queries`` applies them to the tables
of a folder with production settings.  Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, or from a path given as an argument; they must be
present on every executor.
"""
