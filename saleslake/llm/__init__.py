"""Text corpus preparation for LLM training: language ID, scoring, deduplication, mixing, tokenization and auditing.

Nothing else in the library depends on this package. All operators process texts of any length without truncation and
return no rows for empty input. Extra columns may have any name. Handling of nulls, ties and duplicate rows varies and
is documented on each operator.
"""
