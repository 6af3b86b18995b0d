"""Preparing text, pages, chats and vectors for language-model training."""
