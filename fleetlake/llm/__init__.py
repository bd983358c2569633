"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and the
job that applies it to a data folder:

    quality        boilerplate lines per host, repetition rules
    simhash        near-duplicate documents by fingerprint
    substrings     repeated passages across documents
    mixing         source mixing to target weights
    bpe            byte-level BPE encoding and decoding
    token_counts   token counts by a compiled transducer
    ann            approximate nearest neighbours over posting lists
    html_text      main text of web pages
    chat           logged conversations, collapsed and rendered
    toxicity       toxicity scores learned from confirmed and unlabelled text
    alignment      which tokens of two tokenizers stand for each other
    spelling       spelling variants of frequent words
    secrets        secrets, and credential parts that tell only together
"""
