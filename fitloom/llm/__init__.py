"""Operators for preparing language model training data from a web crawl.

    html_extraction, warc               main text extraction and archiving of raw pages
    language, quality, toxicity         classifiers trained on the input corpus
    simhash, curve_search               near-duplicate detection and vector similarity search
    decontamination, personal_data      benchmark decontamination and PII redaction
    packing                             token sequence packing without padding

`jobs` applies each operator to the tables in a data directory.

All operators treat null text as empty and process text without truncation. Operators that add
columns return one row per input row, including duplicates, and overwrite input columns with the
same name. Empty input produces an empty result.
"""
