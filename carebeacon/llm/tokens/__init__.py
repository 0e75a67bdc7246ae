"""Tokenization of documents and conversations, and storage of token ids."""
