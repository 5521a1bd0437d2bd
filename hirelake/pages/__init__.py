"""Parse captured HTML pages into vacancy cards, descriptions, links and rejected records."""
