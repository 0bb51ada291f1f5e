"""Jobs that turn raw documents into training data for language models.

Cleaning (quality classifier, quality rules, exact and near duplicates),
scanning (toxicity, licences), formatting (tool calls of chats) and output
(tokenisation, packing into sequences, compressed token files).

Every job takes DataFrames and returns DataFrames.  Nothing else in the library
imports this package.
"""
