"""LLM text preprocessing: extraction, filtering, deduplication, tokenization and sharding.

Operators take and return DataFrames. They process texts without truncation and treat null as empty.
Operators that add columns overwrite existing columns of the same name and pass all others through.
Operators that filter or modify rows preserve the input columns.
"""
