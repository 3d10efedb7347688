"""Operations for preparing training corpora: near and exact duplicates, personal
data, licences, toxicity, source mixing, tokenisation and vector search."""
