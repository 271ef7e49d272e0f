"""Operators that prepare documents, dialogues and vectors for training language models."""
