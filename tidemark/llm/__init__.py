"""Operations on text corpora: quality selection, deduplication, mixing, tokenising, packing, formatting and privacy."""
