"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take and return DataFrames. Unless documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are always read in full.
* Every row gets its own result, including duplicates and rows without an id. Empty input gives empty output.
* Other columns pass through. An input column with the same name as an output column is overwritten.
"""
