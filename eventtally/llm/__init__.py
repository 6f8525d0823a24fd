"""Operations for preparing language-model training text: filtering, deduplication, mixing, encoding, packing."""
