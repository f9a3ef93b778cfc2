"""Operators that turn raw documents into LLM training data. The rest of the library does not depend on them."""
