"""Rule- and lexicon-based extraction from vacancy text: sections, stack, level, salary and more."""
